"""Roll-ups and reports over inventory usage rows.

Every report aggregates before it compares: the usage rows (one per spot and
vehicle) are first reduced to vehicle weeks with partial aggregation before
the shuffle, and only those small results feed windows and self-joins. A
window is partitioned by vehicle or by week, so a task holds at most one
vehicle's weeks or one week's vehicles, never the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _spots():
    return F.sum("spot_multiplier").alias("spots")


def _spot_seconds():
    return F.sum(F.col("spot_multiplier") * F.col("spot_length")).alias("spot_seconds")


def usage_by_vehicle(usage: DataFrame, by: tuple[str, ...] = ("vehicle_id", "week_start_date")
                     ) -> DataFrame:
    """Spots and spot seconds per vehicle week (or any other grouping ``by``)."""
    return usage.groupBy(*by).agg(_spots(), _spot_seconds())


def usage_by_booking(usage: DataFrame) -> DataFrame:
    """Spots, spot seconds, rows and distinct spots per booking (order) and vehicle.

    A spot seldom has two rows on one vehicle, so distinct spots are counted by the first
    row of each after a sort; a distinct count would hold nearly every row in a hash table.
    """
    booking = ("order_header_id", "vehicle_id")
    same_spot = Window.partitionBy(*booking, "order_spot_id").orderBy("order_spot_id")
    rows = usage.select(*booking, "order_spot_id", "spot_multiplier", "spot_length",
                        F.lag(F.lit(True)).over(same_spot).alias("_earlier_row"))
    first = F.col("_earlier_row").isNull() & F.col("order_spot_id").isNotNull()
    return rows.groupBy(*booking).agg(
        _spots(), _spot_seconds(), F.count(F.lit(1)).alias("usage_rows"),
        F.count(F.when(first, 1)).alias("distinct_spots"))


def usage_by_vehicle_day(usage: DataFrame, spots: DataFrame) -> DataFrame:
    """Spots per vehicle and run date, over booked rows (those with an order week)."""
    run_dates = spots.select(F.col("id").alias("order_spot_id"), "run_date").dropDuplicates(
        ["order_spot_id"])
    booked = usage.where(F.col("order_detail_week_id").isNotNull())
    return (booked.join(run_dates, "order_spot_id")
            .groupBy("vehicle_id", "run_date").agg(_spots(), _spot_seconds()))


def usage_by_spot_type(usage: DataFrame) -> DataFrame:
    """Weekly spots per vehicle and reported spot type (NULL is its own group)."""
    return usage.groupBy("vehicle_id", "week_start_date", "spot_type_id").agg(
        _spots(), F.count(F.lit(1)).alias("usage_rows"))


def usage_by_company_type(usage: DataFrame) -> DataFrame:
    """Weekly spots, spot seconds and distinct orders per company and scheduler type."""
    return usage.groupBy("company_type_id", "scheduler_type_id", "week_start_date").agg(
        _spots(), _spot_seconds(), F.countDistinct("order_header_id").alias("orders"))


def usage_by_daypart(usage: DataFrame) -> DataFrame:
    """Spots per vehicle by the hour its time band starts, with bands crossing midnight."""
    start_hour = F.floor(F.col("start_time") / F.lit(3600)).cast("int").alias("start_hour")
    return usage.groupBy("vehicle_id", start_hour).agg(
        _spots(),
        F.count(F.when(F.col("end_time") < F.col("start_time"), 1)).alias(
            "bands_crossing_midnight"))


def usage_by_daypart_week(usage: DataFrame) -> DataFrame:
    """Spots and spot seconds per vehicle, week and start hour of the time band.

    The grid schedulers plan avails on: one row per vehicle week and hour in
    which the vehicle's bands start, bands crossing midnight counted at their
    start hour.
    """
    start_hour = F.floor(F.col("start_time") / F.lit(3600)).cast("int").alias("start_hour")
    return usage.groupBy("vehicle_id", "week_start_date", start_hour).agg(
        _spots(), _spot_seconds())


def usage_reconciliation(components: DataFrame) -> DataFrame:
    """How each vehicle week's spots are made up, from :func:`usage.usage_components` rows.

    Per vehicle and week: the booked and moved-week row counts, the summed
    base spots, spots moved out of and into the booked slots, spots of
    moved-week rows and pending-move spots undone, and the resulting ``spots``
    (equal to the weekly usage report). The parts are summed over rows whose
    final multiplier is known, so spots = base - moved out + moved in +
    moved week - undone holds exactly; rows with an unknown multiplier (a
    NULL base or move count) are counted in ``unknown_rows``.
    """
    known = F.col("spot_multiplier").isNotNull()

    def total(name: str, alias: str):
        return F.sum(F.when(known, F.col(name))).alias(alias)

    return components.groupBy("vehicle_id", "week_start_date").agg(
        F.count(F.when(F.col("kind") == "booked", 1)).alias("booked_rows"),
        F.count(F.when(F.col("kind") == "moved_week", 1)).alias("moved_week_rows"),
        F.count(F.when(~known, 1)).alias("unknown_rows"),
        total("base_spots", "base_spots"), total("moved_out_spots", "moved_out_spots"),
        total("moved_in_spots", "moved_in_spots"), total("moved_week_spots", "moved_week_spots"),
        total("ledger_spots", "undone_spots"), F.sum("spot_multiplier").alias("spots"))


def negative_usage_rows(usage: DataFrame) -> DataFrame:
    """Usage rows whose net multiplier went below zero."""
    return usage.where(F.col("spot_multiplier") < 0).select(
        "order_spot_id", "package_vehicle_id", "order_detail_week_id", "vehicle_id",
        "week_start_date", "spot_multiplier")


def top_vehicles_by_week(weekly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with the most spots per week; ties go to the smaller vehicle id."""
    order = Window.partitionBy("week_start_date").orderBy(F.col("spots").desc(),
                                                          F.col("vehicle_id").asc())
    ranked = weekly.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("week_start_date", "rank", "vehicle_id",
                                                   "spots")


def rolling_vehicle_usage(weekly: DataFrame, weeks: int = 4) -> DataFrame:
    """Spots over each vehicle's rows whose week starts up to ``weeks - 1`` weeks earlier.

    The frame is a range over the calendar day number, so weeks that do not
    start on Mondays and missing weeks are handled by their dates alone.
    """
    day_no = F.unix_date(F.col("week_start_date"))
    frame = (Window.partitionBy("vehicle_id").orderBy(day_no)
             .rangeBetween(-7 * (weeks - 1), 0))
    return weekly.select(
        "vehicle_id", "week_start_date", "spots",
        F.sum("spots").over(frame).alias(f"spots_{weeks}w"),
        F.count(F.lit(1)).over(frame).cast("int").alias(f"weeks_{weeks}w"))


def week_over_week_change(weekly: DataFrame) -> DataFrame:
    """Each vehicle week against the same vehicle's week starting seven days earlier."""
    previous = weekly.select(
        F.col("vehicle_id").alias("_vehicle"),
        F.date_add("week_start_date", 7).alias("_week"),
        F.col("spots").alias("previous_spots"))
    cond = ((F.col("vehicle_id") == F.col("_vehicle"))
            & (F.col("week_start_date") == F.col("_week")))
    return (weekly.join(previous, cond, "left")
            .select("vehicle_id", "week_start_date", "spots", "previous_spots",
                    (F.col("spots") - F.col("previous_spots")).alias("change")))


def vehicle_usage_share(weekly: DataFrame) -> DataFrame:
    """Each vehicle's share of all spots in its week."""
    totals = weekly.groupBy("week_start_date").agg(F.sum("spots").alias("week_spots"))
    joined = weekly.join(totals, "week_start_date")
    share = F.when(F.col("week_spots") == 0, F.lit(None).cast("double")).otherwise(
        F.col("spots").cast("double") / F.col("week_spots").cast("double"))
    return joined.select("vehicle_id", "week_start_date", "spots", "week_spots",
                         share.alias("share"))


def usage_anomalies(weekly: DataFrame, min_weeks: int = 8, threshold: float = 3.0) -> DataFrame:
    """Vehicle weeks more than ``threshold`` population standard deviations from the mean.

    Only vehicles with at least ``min_weeks`` weeks and a non-zero deviation count.
    """
    stats = (weekly.groupBy("vehicle_id")
             .agg(F.count(F.lit(1)).alias("_weeks"),
                  F.avg(F.col("spots").cast("double")).alias("mean"),
                  F.stddev_pop(F.col("spots").cast("double")).alias("stddev"))
             .where((F.col("_weeks") >= min_weeks) & (F.col("stddev") > 0)))
    joined = weekly.join(stats, "vehicle_id")
    deviation = F.col("spots") - F.col("mean")
    return (joined.where(F.abs(deviation) > F.lit(threshold) * F.col("stddev"))
            .select("vehicle_id", "week_start_date", "spots", "mean", "stddev",
                    (deviation / F.col("stddev")).alias("z")))
