"""Scalar column expressions shared by the inventory and record jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The end date that stands for an open-ended package vehicle.
OPEN_END_DATE = dt.date(2050, 1, 1)

MICROS_PER_SECOND = 1_000_000
LAST_SECOND_OF_DAY = 86_399


def effective_end_date(end: Column) -> Column:
    """An open (NULL) end date reads as 2050-01-01."""
    return F.coalesce(end, F.lit(OPEN_END_DATE))


def net_multiplier(base: Column, moved_from: Column, moved_to: Column) -> Column:
    """Base multiplier, less spots moved out, plus spots moved in; a missing total is 0."""
    return (base.cast("bigint") - F.coalesce(moved_from, F.lit(0)).cast("bigint")
            + F.coalesce(moved_to, F.lit(0)).cast("bigint"))


def reported_spot_type(include_in_avails: Column, spot_type_id: Column) -> Column:
    """NULL when the type is counted in the avails report, else the id (also for unknown types)."""
    return F.when(include_in_avails, F.lit(None).cast("bigint")).otherwise(spot_type_id)


def period_end(start: Column, days: int = 6) -> Column:
    """The date ``days`` after ``start``: a week's end, or a horizon's end."""
    return F.date_add(start, days)


def whole_seconds(time_us: Column) -> Column:
    """A time of day in microseconds, rounded half up to whole seconds, at most 86399."""
    seconds = F.floor((time_us + F.lit(MICROS_PER_SECOND // 2)) / F.lit(MICROS_PER_SECOND))
    return F.least(seconds, F.lit(LAST_SECOND_OF_DAY)).cast("int")


def signed_spots(spots: Column, side: str) -> Column:
    """Spots as a ledger amount: negative on the ``source`` side, positive on the ``target`` side."""
    if side not in ("source", "target"):
        raise ValueError(f"side must be 'source' or 'target', not {side!r}")
    wide = spots.cast("bigint")
    return -wide if side == "source" else wide


def in_horizon(date_col: Column, run_date: dt.date, days: int) -> Column:
    """``run_date`` to ``run_date + days``, both ends included."""
    return date_col.between(F.lit(run_date), F.lit(run_date + dt.timedelta(days=days)))


def normalized_text(text: Column) -> Column:
    """Trim white space at both ends, collapse inner runs to one space, upper-case."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.upper(F.regexp_replace(trimmed, r"\s+", " "))


def normalized_label(text: Column) -> Column:
    """:func:`normalized_text`, with an empty result read as NULL."""
    cleaned = normalized_text(text)
    return F.when(cleaned == "", F.lit(None)).otherwise(cleaned)


def code_point_length(text: Column) -> Column:
    """Length in Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.char_length(text)


def utc_day(column: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    micros_per_day = 86_400 * 1_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(column)) / micros_per_day).cast("int"))
