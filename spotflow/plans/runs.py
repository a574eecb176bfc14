"""Scheduled inventory runs: daily runs, a weekly backfill and the incremental weekly table.

Many runs are computed in one Spark plan (see
:func:`spotflow.operators.usage.inventory_usage_runs`) and stored one
partition per run date with dynamic partition overwrite, so a failed run can
be redone alone by calling the job for that run date only: the other
partitions are left untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotflow.operators import rollups as R
from spotflow.operators import usage as U
from spotflow.operators.restatements import restatements, usage_as_known
from spotflow.plans.inventory import STANDARD_DAYS, STANDARD_RUN_DATE, inventory_usage_sql
from spotflow.session import checkpoint_root, source_key, table_path
from spotflow.sources.sinks import current_version, read_current, write_version
from spotflow.sources.tables import load_tables

#: The week the daily runs cover.
DAILY_FIRST_RUN = dt.date(2026, 11, 16)
DAILY_RUNS = 7
#: The weekly backfill: every Monday from the first run for a year, one week each.
BACKFILL_FIRST_RUN = dt.date(2026, 1, 5)
BACKFILL_RUNS = 52

DAY_BY_DAY_COLUMNS = ("run_date", "order_spot_id", "package_vehicle_id", "vehicle_id",
                      "start_date", "end_date", "spot_multiplier", "spot_type_id",
                      "week_start_date", "order_detail_week_id")


def write_run_partitions(df: DataFrame, path: str, run_dates: list[dt.date]) -> DataFrame:
    """Replace the ``run_date`` partitions of all ``run_dates`` and return those runs' rows.

    Each run also stores one row that only marks it, so a run without rows
    replaces what an earlier one left.
    """
    spark = df.sparkSession
    marks = spark.createDataFrame([(day,) for day in run_dates], "run_date date")
    rows = df.withColumn("is_mark", F.lit(False)).unionByName(
        marks.withColumn("is_mark", F.lit(True)), allowMissingColumns=True)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(path))
    stored = spark.read.schema(rows.schema).parquet(path)
    return stored.where(F.col("run_date").isin(*run_dates) & ~F.col("is_mark")).select(*df.columns)


def usage_day_by_day(spark: SparkSession, location: str, first_run: dt.date = DAILY_FIRST_RUN,
                     runs: int = DAILY_RUNS) -> DataFrame:
    """The procedure run once per day (zero extra days) over a week, one snapshot per day."""
    usage = U.inventory_usage_runs(load_tables(spark, location), first_run, runs, 1, 0)
    rows = usage.select("run_date", *[c for c in DAY_BY_DAY_COLUMNS if c != "run_date"])
    path = table_path(spark, "usage_day_by_day", source_key(location))
    dates = [first_run + dt.timedelta(days=k) for k in range(runs)]
    return write_run_partitions(rows, path, dates).select(*DAY_BY_DAY_COLUMNS)


def weekly_usage_backfill(spark: SparkSession, location: str,
                          first_run: dt.date = BACKFILL_FIRST_RUN,
                          runs: int = BACKFILL_RUNS) -> DataFrame:
    """One weekly run (six extra days) per Monday for a year; per-vehicle totals per run."""
    usage = U.inventory_usage_runs(load_tables(spark, location), first_run, runs, 7, 6)
    totals = usage.groupBy("run_date", "vehicle_id").agg(
        F.sum("spot_multiplier").alias("spots"),
        F.sum(F.col("spot_multiplier") * F.col("spot_length")).alias("spot_seconds"),
        F.count(F.lit(1)).alias("usage_rows"))
    path = table_path(spark, "weekly_usage_backfill", source_key(location))
    dates = [first_run + dt.timedelta(days=7 * k) for k in range(runs)]
    return write_run_partitions(totals, path, dates).select(
        "run_date", "vehicle_id", "spots", "spot_seconds", "usage_rows")


def usage_restatements(spark: SparkSession, location: str,
                       first_run: dt.date = BACKFILL_FIRST_RUN,
                       runs: int = BACKFILL_RUNS) -> DataFrame:
    """What each weekly run reported per vehicle with the moves landed by then, and the change
    since: the same week's spots with every move known, less those."""
    return restatements(usage_as_known(load_tables(spark, location), first_run, runs, 7, 6))


def incremental_usage_by_vehicle(spark: SparkSession, location: str,
                                 run_date: dt.date = STANDARD_RUN_DATE,
                                 days: int = STANDARD_DAYS) -> DataFrame:
    """Keep the stored weekly usage-per-vehicle table current by merging only what changed.

    New totals are compared with the stored table on (vehicle, week): changed
    totals are updated, new vehicle weeks inserted and vanished ones deleted;
    unchanged rows are kept as stored. When nothing changed nothing is
    written, so a rerun on unchanged input is a no-op. Returns the stored table.
    """
    key = ["vehicle_id", "week_start_date"]
    fresh = R.usage_by_vehicle(U.inventory_usage(load_tables(spark, location), run_date, days, 0))
    path = table_path(spark, "usage_by_vehicle_current", source_key(location),
                      f"run_date={run_date.isoformat()}", f"days={days}")
    stored = read_current(spark, path, fresh.schema)
    version = current_version(spark, path) or 0
    if stored is None:
        return write_version(fresh, path, version + 1)
    old = stored.select(*key, F.col("spots").alias("_old_spots"),
                        F.col("spot_seconds").alias("_old_seconds"))
    checkpoint_root(spark)
    compared = fresh.join(old, key, "full_outer").checkpoint()
    changed = (F.col("spots").isNull() | F.col("_old_spots").isNull()
               | (F.col("spots") != F.col("_old_spots"))
               | (F.col("spot_seconds") != F.col("_old_seconds")))
    if compared.where(changed).limit(1).count() == 0:
        return stored
    merged = (compared.where(F.col("spots").isNotNull())
              .select(*key,
                      F.when(changed, F.col("spots")).otherwise(F.col("_old_spots")).alias("spots"),
                      F.when(changed, F.col("spot_seconds")).otherwise(F.col("_old_seconds"))
                      .alias("spot_seconds")))
    return write_version(merged, path, version + 1)


# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

def _usage_day_by_day_sql() -> str:
    cols = ", ".join(DAY_BY_DAY_COLUMNS[1:])
    parts = []
    for k in range(DAILY_RUNS):
        day = DAILY_FIRST_RUN + dt.timedelta(days=k)
        parts.append(f"SELECT DATE '{day.isoformat()}' AS run_date, {cols} "
                     f"FROM ({inventory_usage_sql(day, 0)})")
    return "\nUNION ALL\n".join(parts)


def _weekly_usage_backfill_sql() -> str:
    parts = []
    for k in range(BACKFILL_RUNS):
        day = BACKFILL_FIRST_RUN + dt.timedelta(days=7 * k)
        parts.append(f"SELECT DATE '{day.isoformat()}' AS run_date, vehicle_id, "
                     f"CAST(sum(spot_multiplier) AS BIGINT) AS spots, "
                     f"CAST(sum(spot_multiplier * spot_length) AS BIGINT) AS spot_seconds, "
                     f"count(*) AS usage_rows FROM ({inventory_usage_sql(day, 6)}) "
                     f"GROUP BY vehicle_id")
    return "\nUNION ALL\n".join(parts)


def _usage_restatements_sql() -> str:
    """Every run done by itself, over the moves landed before it and over all moves."""
    parts = []
    for k in range(BACKFILL_RUNS):
        day = BACKFILL_FIRST_RUN + dt.timedelta(days=7 * k)
        spots = f"vehicle_id, sum(spot_multiplier) AS n FROM ({inventory_usage_sql(day, 6)})"
        parts.append(
            f"SELECT DATE '{day}' AS run_date, vehicle_id, then_known.n AS reported,"
            " all_known.n AS restated FROM (WITH package_vehicle_move AS (SELECT * FROM"
            f" main.package_vehicle_move WHERE loaded_at < TIMESTAMP '{day} 00:00:00')"
            f" SELECT {spots} GROUP BY 1) then_known FULL JOIN"
            f" (SELECT {spots} GROUP BY 1) all_known USING (vehicle_id)")
    union = "\nUNION ALL\n".join(parts)
    return f"""SELECT run_date, vehicle_id, CAST(coalesce(reported, 0) AS BIGINT) AS reported_spots,
        CAST(coalesce(restated, 0) AS BIGINT) AS restated_spots,
        CAST(coalesce(restated, 0) - coalesce(reported, 0) AS BIGINT) AS change FROM ({union})"""


USAGE_RESTATEMENTS_SQL = _usage_restatements_sql()
USAGE_DAY_BY_DAY_SQL = _usage_day_by_day_sql()
WEEKLY_USAGE_BACKFILL_SQL = _weekly_usage_backfill_sql()
INCREMENTAL_USAGE_BY_VEHICLE_SQL = f"""
SELECT vehicle_id, week_start_date, CAST(sum(spot_multiplier) AS BIGINT) AS spots,
       CAST(sum(spot_multiplier * spot_length) AS BIGINT) AS spot_seconds
FROM ({inventory_usage_sql(STANDARD_RUN_DATE, STANDARD_DAYS)})
GROUP BY vehicle_id, week_start_date
"""
