"""Spot-move reports and upkeep jobs as runnable queries over stored tables.

Each public function takes ``(spark, location)``; ``location`` holds the
inventory tables as ``<name>.parquet``. ``*_SQL`` constants state the same
results as plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotflow import schemas
from spotflow.operators import move_reports as MR
from spotflow.operators import moves as mv
from spotflow.plans.inventory import MOVE_LEDGER_SQL
from spotflow.session import source_key, table_path
from spotflow.sources.sinks import current_version, read_current, write_snapshot, write_version
from spotflow.sources.tables import load_tables, read_table


def _moves(spark: SparkSession, location: str) -> DataFrame:
    return mv.distinct_moves(read_table(spark, location, "package_vehicle_move"))


def _pending(spark: SparkSession, location: str) -> DataFrame:
    """Pending moves, picked before the de-duplication so that only they are shuffled."""
    table = read_table(spark, location, "package_vehicle_move")
    return mv.distinct_moves(mv.pending_moves(table))


def ledger_by_week(spark: SparkSession, location: str) -> DataFrame:
    """Net pending-move spots per package vehicle and week, with debit and credit counts."""
    tables = load_tables(spark, location)
    ledger = mv.ledger_from_table(tables.package_vehicle_move, tables.order_detail_week)
    return ledger.groupBy("package_vehicle_id", "week_start").agg(
        F.sum("spots").alias("spots"),
        F.count(F.when(F.col("spots") < 0, 1)).alias("debits"),
        F.count(F.when(F.col("spots") > 0, 1)).alias("credits"))


def pending_moves_by_vehicle(spark: SparkSession, location: str) -> DataFrame:
    """Backlog of unprocessed moves per source vehicle."""
    return MR.pending_moves_by_vehicle(_pending(spark, location),
                                       read_table(spark, location, "package_vehicle"))


def late_moves(spark: SparkSession, location: str) -> DataFrame:
    """Moves that landed a day or more after they were made."""
    late = MR.late_moves(read_table(spark, location, "package_vehicle_move"))
    return late.dropDuplicates(["id"])


def latest_move_per_slot(spark: SparkSession, location: str) -> DataFrame:
    """The most recent move out of each source slot."""
    return MR.latest_move_per_slot(_moves(spark, location))


def doubled_moves(spark: SparkSession, location: str) -> DataFrame:
    """Groups of moves with different ids but identical content."""
    return MR.doubled_moves(_moves(spark, location))


def unbalanced_moves(spark: SparkSession, location: str) -> DataFrame:
    """Pending moves whose ledger entries cannot balance."""
    weeks = read_table(spark, location, "order_detail_week")
    return MR.unbalanced_moves(mv.ledger_entries(_pending(spark, location), weeks))


def move_target_shapes(spark: SparkSession, location: str) -> DataFrame:
    """Moves and spots by which target fields are set and by processed state."""
    return MR.move_target_shapes(_moves(spark, location))


def move_chain_paths(spark: SparkSession, location: str) -> DataFrame:
    """The path of each order spot moved more than once: one row per move, in order."""
    return MR.move_chains(_moves(spark, location))


def renumber_moves(spark: SparkSession, location: str) -> DataFrame:
    """A dense new id per distinct move, from 1 in the order the moves landed."""
    rows = _moves(spark, location).select("id", "loaded_at")
    return MR.renumber(rows, ("loaded_at", "id"))


def mark_moves_processed(spark: SparkSession, location: str) -> DataFrame:
    """Set the processed flag on every pending move of the stored move table.

    The stored move table (one row per move id) lives under the output root,
    one per source folder; the first run takes it from the source table, later
    runs add moves that have landed since. Every other column stays as it is.
    When nothing is pending the run writes nothing, so a rerun is a no-op.
    Returns, per move id, whether it was pending before this run.
    """
    path = table_path(spark, "package_vehicle_move", source_key(location))
    landed = _moves(spark, location)
    stored = read_current(spark, path, schemas.PACKAGE_VEHICLE_MOVE)
    if stored is not None:
        landed = stored.unionByName(landed.join(stored.select("id"), "id", "left_anti"))
    outcome = landed.select("id", (F.col("is_inventory_processed") == F.lit(False))
                            .alias("was_pending"))
    version = current_version(spark, path) or 0
    if stored is not None and landed.where(F.col("is_inventory_processed") == F.lit(False)
                                           ).limit(1).count() == 0:
        return outcome.select("id", "was_pending", F.lit(True).alias("is_inventory_processed"))
    updated = landed.withColumn("is_inventory_processed", F.lit(True)).select(
        *schemas.PACKAGE_VEHICLE_MOVE.fieldNames())
    run = write_snapshot(outcome, table_path(spark, "mark_moves_processed", source_key(location),
                                             f"version={version + 1}"))
    write_version(updated, path, version + 1)
    return run.select("id", "was_pending", F.lit(True).alias("is_inventory_processed"))


# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

_DISTINCT_MOVES = "(SELECT DISTINCT * FROM package_vehicle_move)"

LEDGER_BY_WEEK_SQL = f"""
SELECT package_vehicle_id, week_start, CAST(sum(spots) AS BIGINT) AS spots,
       count(*) FILTER (WHERE spots < 0) AS debits, count(*) FILTER (WHERE spots > 0) AS credits
FROM ({MOVE_LEDGER_SQL}) GROUP BY package_vehicle_id, week_start
"""

PENDING_MOVES_BY_VEHICLE_SQL = f"""
SELECT pv.vehicle_id, count(*) AS moves, CAST(sum(m.spots) AS BIGINT) AS spots,
       min(m.moved_at) AS oldest_moved_at
FROM {_DISTINCT_MOVES} m LEFT JOIN package_vehicle pv ON pv.id = m.source_package_vehicle_id
WHERE m.is_inventory_processed = false
GROUP BY pv.vehicle_id
"""

LATE_MOVES_SQL = f"""
SELECT id, moved_at, loaded_at,
       CAST((epoch_us(loaded_at) - epoch_us(moved_at)) // 1000000 AS BIGINT) AS delay_seconds
FROM {_DISTINCT_MOVES}
WHERE epoch_us(loaded_at) - epoch_us(moved_at) >= 86400000000
"""

LATEST_MOVE_PER_SLOT_SQL = f"""
SELECT source_package_vehicle_id, source_order_detail_week_id, source_order_spot_id, id,
       moved_at, spots, target_week, moves
FROM (SELECT *, row_number() OVER w AS rn,
             count(*) OVER (PARTITION BY source_package_vehicle_id, source_order_detail_week_id,
                                         source_order_spot_id) AS moves
      FROM {_DISTINCT_MOVES}
      WINDOW w AS (PARTITION BY source_package_vehicle_id, source_order_detail_week_id,
                                source_order_spot_id ORDER BY moved_at DESC, id DESC))
WHERE rn = 1
"""

DOUBLED_MOVES_SQL = f"""
SELECT source_package_vehicle_id, source_order_detail_week_id, source_order_spot_id,
       target_package_vehicle_id, target_order_detail_week_id, target_order_spot_id,
       target_week, spots, is_inventory_processed, count(*) AS move_count, min(id) AS min_id,
       max(id) AS max_id
FROM {_DISTINCT_MOVES}
GROUP BY ALL HAVING count(*) >= 2
"""

UNBALANCED_MOVES_SQL = """
WITH mv AS (SELECT DISTINCT * FROM package_vehicle_move WHERE is_inventory_processed = false),
debit AS (SELECT m.id, -m.spots AS spots FROM mv m
          JOIN order_detail_week w ON w.id = m.source_order_detail_week_id),
credit AS (SELECT m.id, m.spots AS spots, coalesce(m.target_week, w.start_date) AS week_start
           FROM mv m LEFT JOIN order_detail_week w
             ON w.id = m.target_order_detail_week_id AND m.target_week IS NULL)
SELECT c.id, CAST(coalesce(d.spots, 0) AS BIGINT) AS debit_spots,
       CAST(c.spots AS BIGINT) AS credit_spots, c.week_start AS credit_week_start
FROM credit c LEFT JOIN debit d USING (id)
WHERE coalesce(d.spots, 0) + c.spots <> 0 OR c.week_start IS NULL
"""

MOVE_TARGET_SHAPES_SQL = f"""
SELECT target_package_vehicle_id IS NOT NULL AS has_target_package_vehicle,
       target_order_detail_week_id IS NOT NULL AS has_target_week_id,
       target_order_spot_id IS NOT NULL AS has_target_spot,
       target_week IS NOT NULL AS has_target_week, is_inventory_processed,
       count(*) AS moves, CAST(sum(spots) AS BIGINT) AS spots
FROM {_DISTINCT_MOVES} GROUP BY ALL
"""

RENUMBER_MOVES_SQL = """
SELECT id, loaded_at, row_number() OVER (ORDER BY loaded_at, id) AS new_id
FROM (SELECT DISTINCT id, loaded_at FROM package_vehicle_move)
"""

MARK_MOVES_PROCESSED_SQL = """
SELECT DISTINCT id, is_inventory_processed = false AS was_pending, true AS is_inventory_processed
FROM package_vehicle_move
"""

MOVE_CHAIN_PATHS_SQL = f"""
SELECT source_order_spot_id, step, moves, id AS move_id, moved_at, source_package_vehicle_id,
       source_order_detail_week_id, target_package_vehicle_id, target_order_detail_week_id,
       target_order_spot_id, target_week, spots
FROM (SELECT *, row_number() OVER (PARTITION BY source_order_spot_id ORDER BY moved_at NULLS FIRST, id) AS step,
             count(*) OVER (PARTITION BY source_order_spot_id) AS moves
      FROM {_DISTINCT_MOVES} WHERE source_order_spot_id IS NOT NULL)
WHERE moves >= 2
"""
