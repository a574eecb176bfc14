"""Inventory jobs as runnable queries over a folder of stored tables.

Each public function takes ``(spark, location)``, where ``location`` holds the
nine inventory tables as ``<name>.parquet``, and returns a DataFrame. Jobs
that must leave a stored result (a snapshot per run) write it under
:func:`spotflow.session.output_root` and return the stored rows.

The ``*_SQL`` constants state the same results as plain SQL over the raw
tables (registered as views under their table names). They are written
independently of the Spark plans, with correlated sums instead of the
pre-aggregated joins, and serve as reference queries in the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spotflow.operators import moves as mv
from spotflow.operators import usage as U
from spotflow.session import source_key, table_path
from spotflow.sources.sinks import write_snapshot
from spotflow.sources.tables import load_tables

#: The standard run of the usage reports: one year of Mondays-first weeks.
STANDARD_RUN_DATE = dt.date(2026, 1, 5)
STANDARD_DAYS = 363


def snapshot_path(spark: SparkSession, name: str, location: str, run_date: dt.date,
                  days: int) -> str:
    """Folder of the stored snapshot of ``name`` for one source, run date and day count."""
    return table_path(spark, name, source_key(location), f"run_date={run_date.isoformat()}", f"days={days}")


def booked_usage(spark: SparkSession, location: str, run_date: dt.date = STANDARD_RUN_DATE,
                 days: int = STANDARD_DAYS) -> DataFrame:
    """Booked spots in the horizon, one row per spot and package vehicle, net of all moves."""
    return U.booked_usage(load_tables(spark, location), run_date, days)


def moved_week_usage(spark: SparkSession, location: str, run_date: dt.date = STANDARD_RUN_DATE,
                     days: int = STANDARD_DAYS) -> DataFrame:
    """Spots moved into a week starting in the horizon, kept on the source package vehicle."""
    return U.moved_week_usage(load_tables(spark, location), run_date, days)


def move_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Signed ledger of pending moves: a debit per source slot and a credit per target."""
    tables = load_tables(spark, location)
    return mv.ledger_from_table(tables.package_vehicle_move, tables.order_detail_week)


def inventory_usage(spark: SparkSession, location: str, run_date: dt.date = STANDARD_RUN_DATE,
                    days: int = STANDARD_DAYS, spots_moved: int = 0,
                    anchor: str = "start_date") -> DataFrame:
    """The whole inventory procedure for one run, stored as a snapshot per run date and days.

    A rerun with the same arguments replaces that snapshot. The stored rows
    are returned.
    """
    usage = U.inventory_usage(load_tables(spark, location), run_date, days, spots_moved, anchor)
    name = "inventory_usage" if anchor == "start_date" else "inventory_usage_week_anchor"
    if run_date is None:
        return usage
    return write_snapshot(usage, snapshot_path(spark, name, location, run_date, days))


def inventory_usage_week_anchor(spark: SparkSession, location: str) -> DataFrame:
    """The procedure with pending moves matched on each row's week start, the likely intent."""
    return inventory_usage(spark, location, anchor="week_start_date")


def spot_vehicle_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Every eligible spot and package-vehicle pair, before horizon and moves."""
    return U.spot_vehicle_candidates(load_tables(spark, location)).select(
        "order_spot_id", "package_vehicle_id", "vehicle_id", "run_date", "week_start_date")


def order_spot_facts(spark: SparkSession, location: str) -> DataFrame:
    """The order hierarchy flattened to one row per spot, stored as a reusable fact table."""
    facts = U.order_spot_facts(load_tables(spark, location))
    return write_snapshot(facts, table_path(spark, "order_spot_facts", source_key(location)))


def slot_move_totals(spark: SparkSession, location: str) -> DataFrame:
    """Spots moved out of and into each slot, over all moves processed or not."""
    moves = mv.distinct_moves(load_tables(spark, location).package_vehicle_move)
    return mv.slot_move_totals(moves)


# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------


def _horizon(run_date: dt.date, days: int) -> str:
    return f"DATE '{run_date.isoformat()}' AND DATE '{run_date.isoformat()}' + {days}"


CANDIDATES_SQL = """
SELECT s.id AS order_spot_id, s.run_date, pv.id AS package_vehicle_id,
       CAST(least((pv.start_time + 500000) // 1000000, 86399) AS INTEGER) AS start_time,
       CAST(least((pv.end_time + 500000) // 1000000, 86399) AS INTEGER) AS end_time,
       pv.monday, pv.tuesday, pv.wednesday, pv.thursday, pv.friday, pv.saturday, pv.sunday,
       pv.start_date, coalesce(pv.end_date, DATE '2050-01-01') AS end_date,
       pv.spot_multiplier AS base_multiplier, pv.vehicle_id,
       CASE WHEN st.include_in_avails_report THEN NULL ELSE pv.spot_type_id END AS spot_type_id,
       d.length AS spot_length, w.start_date AS week_start_date, h.company_type_id,
       h.scheduler_type_id, h.order_status_id, d.non_spot, h.id AS order_header_id,
       w.id AS order_detail_week_id
FROM (SELECT DISTINCT * FROM order_spot) s
JOIN order_detail_week w ON w.id = s.order_detail_week_id
JOIN order_detail d ON d.id = w.order_detail_id
JOIN order_header h ON h.id = d.order_header_id
JOIN ad_package p ON p.id = d.package_id
JOIN package_vehicle pv ON pv.package_id = p.id
JOIN vehicle v ON v.id = pv.vehicle_id
LEFT JOIN spot_type st ON st.id = pv.spot_type_id
WHERE h.is_flex = false AND h.order_status_id IN (1, 2) AND p.package_type_id <> 6
"""

def booked_usage_sql(run_date: dt.date, days: int) -> str:
    """Booked usage rows of one run, as SQL."""
    return f"""
WITH mv AS (SELECT DISTINCT * FROM package_vehicle_move),
cand AS ({CANDIDATES_SQL})
SELECT c.order_spot_id, c.package_vehicle_id, c.start_time, c.end_time, c.monday, c.tuesday,
       c.wednesday, c.thursday, c.friday, c.saturday, c.sunday, c.start_date, c.end_date,
       CAST(c.base_multiplier
            - coalesce((SELECT sum(m.spots) FROM mv m
                        WHERE m.source_package_vehicle_id = c.package_vehicle_id
                          AND m.source_order_detail_week_id = c.order_detail_week_id
                          AND m.source_order_spot_id = c.order_spot_id), 0)
            + coalesce((SELECT sum(m.spots) FROM mv m
                        WHERE m.target_package_vehicle_id = c.package_vehicle_id
                          AND m.target_order_detail_week_id = c.order_detail_week_id
                          AND m.target_order_spot_id = c.order_spot_id), 0) AS BIGINT)
         AS spot_multiplier,
       c.vehicle_id, c.spot_type_id, c.spot_length, c.week_start_date, c.company_type_id,
       c.scheduler_type_id, c.order_status_id, c.non_spot, c.order_header_id,
       c.order_detail_week_id
FROM cand c
WHERE c.run_date BETWEEN {_horizon(run_date, days)}
"""

def moved_week_usage_sql(run_date: dt.date, days: int) -> str:
    """Moved-week usage rows of one run, as SQL."""
    return f"""
WITH mv AS (SELECT DISTINCT * FROM package_vehicle_move),
cand AS ({CANDIDATES_SQL})
SELECT DISTINCT c.order_spot_id, c.package_vehicle_id, c.start_time, c.end_time, c.monday,
       c.tuesday, c.wednesday, c.thursday, c.friday, c.saturday, c.sunday,
       m.target_week AS start_date, m.target_week + 6 AS end_date,
       CAST(m.spots AS BIGINT) AS spot_multiplier, c.vehicle_id, c.spot_type_id, c.spot_length,
       m.target_week AS week_start_date, c.company_type_id, c.scheduler_type_id,
       c.order_status_id, c.non_spot, c.order_header_id,
       CAST(NULL AS BIGINT) AS order_detail_week_id
FROM cand c
JOIN mv m ON m.source_package_vehicle_id = c.package_vehicle_id
         AND m.source_order_detail_week_id = c.order_detail_week_id
         AND m.source_order_spot_id = c.order_spot_id
WHERE m.target_week BETWEEN {_horizon(run_date, days)}
"""

MOVE_LEDGER_SQL = """
WITH mv AS (SELECT DISTINCT * FROM package_vehicle_move WHERE is_inventory_processed = false)
SELECT m.source_package_vehicle_id AS package_vehicle_id,
       m.source_order_detail_week_id AS order_detail_week_id,
       m.source_order_spot_id AS order_spot_id, w.start_date AS week_start,
       CAST(-m.spots AS BIGINT) AS spots
FROM mv m JOIN order_detail_week w ON w.id = m.source_order_detail_week_id
UNION ALL
SELECT m.target_package_vehicle_id, m.target_order_detail_week_id, m.target_order_spot_id,
       w.start_date, CAST(m.spots AS BIGINT)
FROM mv m LEFT JOIN order_detail_week w ON w.id = m.target_order_detail_week_id
WHERE m.target_week IS NULL
UNION ALL
SELECT m.target_package_vehicle_id, m.target_order_detail_week_id, m.target_order_spot_id,
       m.target_week, CAST(m.spots AS BIGINT)
FROM mv m
WHERE m.target_week IS NOT NULL
"""

_USAGE_COLUMNS_SQL = """u.order_spot_id, u.package_vehicle_id, u.start_time, u.end_time,
       u.monday, u.tuesday, u.wednesday, u.thursday, u.friday, u.saturday, u.sunday,
       u.start_date, u.end_date"""
_USAGE_TAIL_SQL = """u.vehicle_id, u.spot_type_id, u.spot_length, u.week_start_date,
       u.company_type_id, u.scheduler_type_id, u.order_status_id, u.non_spot,
       u.order_header_id, u.order_detail_week_id"""


def inventory_usage_sql(run_date: dt.date, days: int, anchor: str = "start_date") -> str:
    """The whole procedure for one run, as SQL with a correlated ledger sum."""
    return f"""
WITH ledger AS ({MOVE_LEDGER_SQL}),
u AS (SELECT * FROM ({booked_usage_sql(run_date, days)})
      UNION ALL SELECT * FROM ({moved_week_usage_sql(run_date, days)}))
SELECT {_USAGE_COLUMNS_SQL},
       CAST(u.spot_multiplier
            - coalesce((SELECT sum(l.spots) FROM ledger l
                        WHERE l.package_vehicle_id = u.package_vehicle_id
                          AND l.order_spot_id = u.order_spot_id
                          AND u.{anchor} BETWEEN l.week_start AND l.week_start + 6), 0)
            AS BIGINT) AS spot_multiplier,
       {_USAGE_TAIL_SQL}
FROM u
"""


BOOKED_USAGE_SQL = booked_usage_sql(STANDARD_RUN_DATE, STANDARD_DAYS)
MOVED_WEEK_USAGE_SQL = moved_week_usage_sql(STANDARD_RUN_DATE, STANDARD_DAYS)
INVENTORY_USAGE_SQL = inventory_usage_sql(STANDARD_RUN_DATE, STANDARD_DAYS)
INVENTORY_USAGE_WEEK_ANCHOR_SQL = inventory_usage_sql(STANDARD_RUN_DATE, STANDARD_DAYS,
                                                      "week_start_date")

SPOT_VEHICLE_CANDIDATES_SQL = f"""
SELECT order_spot_id, package_vehicle_id, vehicle_id, run_date, week_start_date
FROM ({CANDIDATES_SQL})
"""

ORDER_SPOT_FACTS_SQL = """
SELECT s.id AS order_spot_id, s.run_date, w.id AS order_detail_week_id,
       w.start_date AS week_start_date, w.end_date AS week_end_date, d.id AS order_detail_id,
       d.package_id, d.length AS spot_length, d.non_spot, h.id AS order_header_id,
       h.company_type_id, h.scheduler_type_id, h.order_status_id, h.is_flex
FROM (SELECT DISTINCT * FROM order_spot) s
JOIN order_detail_week w ON w.id = s.order_detail_week_id
JOIN order_detail d ON d.id = w.order_detail_id
JOIN order_header h ON h.id = d.order_header_id
"""

SLOT_MOVE_TOTALS_SQL = """
WITH mv AS (SELECT DISTINCT * FROM package_vehicle_move),
slots AS (
  SELECT source_package_vehicle_id AS pv, source_order_detail_week_id AS wk,
         source_order_spot_id AS sp FROM mv
  UNION
  SELECT target_package_vehicle_id, target_order_detail_week_id, target_order_spot_id FROM mv
  WHERE target_package_vehicle_id IS NOT NULL AND target_order_detail_week_id IS NOT NULL
    AND target_order_spot_id IS NOT NULL),
totals AS (
  SELECT pv, wk, sp,
         CAST(coalesce((SELECT sum(spots) FROM mv WHERE source_package_vehicle_id = pv
                        AND source_order_detail_week_id = wk AND source_order_spot_id = sp), 0)
              AS BIGINT) AS moved_from,
         CAST(coalesce((SELECT sum(spots) FROM mv WHERE target_package_vehicle_id = pv
                        AND target_order_detail_week_id = wk AND target_order_spot_id = sp), 0)
              AS BIGINT) AS moved_to
  FROM slots)
SELECT pv AS package_vehicle_id, wk AS order_detail_week_id, sp AS order_spot_id, moved_from,
       moved_to, moved_to - moved_from AS net
FROM totals
"""
