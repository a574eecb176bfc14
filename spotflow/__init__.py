"""spotflow: advertising-inventory usage and medical-record file loading on Spark.

Two batch domains share this package:

* **Inventory usage** - from orders, packages, package vehicles and spot moves,
  compute how many spots each booking takes on each vehicle (advertising
  outlet) over a date range, net of moves, with a signed ledger of pending
  moves and weekly roll-ups.
* **Record loading** - find XML, tab-separated text and workbook files in a
  drop folder listing, parse them in parallel, derive patient biography,
  laboratory and claims text columns held to 500 characters, and load them.

Everything is a function from DataFrames to DataFrames; nothing is collected
to the Spark driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
