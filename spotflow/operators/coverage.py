"""How many capacity rows cover each moment of a vehicle's calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _micros(moment: dt.datetime) -> int:
    return int(moment.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def covered_times(capacity: DataFrame, low: int, high: int) -> DataFrame:
    """``vehicle_id, covered_from, covered_to`` of every day on which a capacity row holds.

    A row holds on its weekday from its start to its end date; a band that ends before it
    starts ends on the next day. Times are microseconds since 1970, cut to ``low`` and ``high``.
    """
    # Day 0 is a Thursday, so day + 3 falls on Monday 0 of its week.
    first = F.greatest(F.unix_date("start_date"), F.lit(low // DAY_MICROS - 1))
    first = first + F.pmod(F.col("weekday") - 1 - (first + 3), F.lit(7))
    last = F.least(F.coalesce(F.unix_date("end_date"), F.lit(high // DAY_MICROS)),
                   F.lit(high // DAY_MICROS))
    days = F.when(first <= last, F.sequence(first, last, F.lit(7).cast("long")))
    next_day = F.when(F.col("end_time") < F.col("start_time"), DAY_MICROS).otherwise(0)
    midnight = F.col("day") * DAY_MICROS
    return (capacity.select("vehicle_id", "start_time", "end_time", F.explode(days).alias("day"))
            .select("vehicle_id",
                    F.greatest(midnight + F.col("start_time"), F.lit(low)).alias("covered_from"),
                    F.least(midnight + F.col("end_time") + next_day, F.lit(high))
                    .alias("covered_to"))
            .where("covered_from < covered_to"))


def coverage_faults(vehicles: DataFrame, capacity: DataFrame, start: dt.datetime,
                    end: dt.datetime) -> DataFrame:
    """Longest stretches from ``start`` to ``end`` (UTC) that no row or several rows cover.

    Columns: ``vehicle_id, starts_at, ends_at, capacity_rows``. Covered times become changes
    of the number of rows in force. Changes at one moment add up before the shuffle, and where
    one band follows another they cancel out; so only moments at which the number truly
    changes are put in order, about two for each fault.
    """
    low, high = _micros(start), _micros(end)
    sides = F.explode(F.array(F.struct(F.col("covered_from").alias("at"), F.lit(1).alias("change")),
                              F.struct(F.col("covered_to").alias("at"), F.lit(-1).alias("change"))))
    changes = covered_times(capacity, low, high).select("vehicle_id", sides.alias("side")).select(
        "vehicle_id", "side.*")
    known = vehicles.select(F.col("id").alias("vehicle_id")).distinct()
    opening = known.select("vehicle_id", F.lit(low).alias("at"), F.lit(0).alias("change"))
    moments = (changes.join(known, "vehicle_id", "left_semi").unionByName(opening)
               .groupBy("vehicle_id", "at").agg(F.sum("change").alias("change"))
               .where((F.col("at") == low) | (F.col("change") != 0)).where(F.col("at") < high))
    in_time = Window.partitionBy("vehicle_id").orderBy("at")
    counted = moments.select(
        "vehicle_id", F.timestamp_micros("at").alias("starts_at"),
        F.timestamp_micros(F.lead("at", 1, high).over(in_time)).alias("ends_at"),
        F.sum("change").over(in_time).alias("capacity_rows"))
    return counted.where("capacity_rows != 1")
