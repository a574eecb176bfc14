"""Cheap approximate reports for frequent refresh: distinct counts, quantiles, heavy hitters.

All three are single aggregations whose partial states (HyperLogLog sketches,
quantile summaries, partial sums) are merged after the shuffle, so their cost
grows with the number of groups, not with group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotflow.operators import moves as mv
from spotflow.plans.reports import standard_usage
from spotflow.session import checkpoint_root
from spotflow.sources.tables import load_tables, read_table

#: Binary logarithm of the registers of a distinct-count sketch: a relative error of 0.8%, so
#: that the 5% bound is six times as wide.
SKETCH_LOG_SIZE = 14
#: Quantile summary accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
#: Share of all moved spots above which a source package vehicle is reported.
HEAVY_SHARE = 0.01


def approx_distinct_spots_by_vehicle(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct spots per vehicle and week (HyperLogLog).

    There are many vehicle weeks with few spots each. A sketch therefore grows with its spots
    up to its full size, and a task sorts its vehicle weeks rather than hold a sketch of each.
    """
    usage = standard_usage(load_tables(spark, location))
    sketch = F.hll_sketch_agg("order_spot_id", SKETCH_LOG_SIZE)
    return usage.groupBy("vehicle_id", "week_start_date").agg(
        F.hll_sketch_estimate(sketch).alias("spots_estimate"))


def approx_multiplier_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 95th percentile of net spot multipliers per vehicle."""
    usage = standard_usage(load_tables(spark, location))
    quantiles = F.percentile_approx("spot_multiplier", [0.5, 0.95], QUANTILE_ACCURACY)
    return (usage.groupBy("vehicle_id")
            .agg(quantiles.alias("q"), F.count(F.lit(1)).alias("rows"))
            .select("vehicle_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    "rows"))


def heavy_moved_package_vehicles(spark: SparkSession, location: str,
                                 share: float = HEAVY_SHARE) -> DataFrame:
    """Source package vehicles losing more than ``share`` of all moved spots.

    One aggregation pass gives exact per-vehicle sums (so the estimate error
    is zero); the total is the sum of those.
    """
    checkpoint_root(spark)
    moves = mv.distinct_moves(read_table(spark, location, "package_vehicle_move"))
    sums = moves.groupBy("source_package_vehicle_id").agg(
        F.sum(F.col("spots").cast("bigint")).alias("spots_estimate")).checkpoint()
    total = sums.select(F.sum("spots_estimate")).scalar()
    return sums.where(F.col("spots_estimate") > F.lit(share) * total)


HEAVY_MOVED_PACKAGE_VEHICLES_SQL = """
WITH m AS (SELECT DISTINCT * FROM package_vehicle_move),
s AS (SELECT source_package_vehicle_id, CAST(sum(spots) AS BIGINT) AS spots_estimate FROM m
      GROUP BY source_package_vehicle_id)
SELECT * FROM s WHERE spots_estimate > 0.01 * (SELECT sum(spots) FROM m)
"""
