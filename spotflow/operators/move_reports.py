"""Reports and upkeep over the spot-move table.

All inputs are expected to hold one row per move id (see
:func:`spotflow.operators.moves.distinct_moves`). Per-slot and per-vehicle
results are aggregations with partial aggregation before the shuffle, so the
hot source package vehicle (a large share of all moves) costs one partial row
per task. The dense renumbering never funnels rows through one task: it
range-partitions by the ordering key and adds per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotflow.operators.moves import SOURCE_SLOT, TARGET_SLOT, pending_moves
from spotflow.session import checkpoint_root

MOVE_CONTENT = (*SOURCE_SLOT, *TARGET_SLOT, "target_week", "spots", "is_inventory_processed")
MICROS_PER_DAY = 86_400 * 1_000_000


def pending_moves_by_vehicle(moves: DataFrame, package_vehicles: DataFrame) -> DataFrame:
    """Backlog of pending moves per source vehicle (NULL when the package vehicle is unknown)."""
    vehicles = package_vehicles.select(F.col("id").alias("source_package_vehicle_id"),
                                       "vehicle_id").dropDuplicates(["source_package_vehicle_id"])
    return (pending_moves(moves).join(vehicles, "source_package_vehicle_id", "left")
            .groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("moves"),
                 F.sum(F.col("spots").cast("bigint")).alias("spots"),
                 F.min("moved_at").alias("oldest_moved_at")))


def late_moves(moves: DataFrame, min_delay_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Moves that landed at least a day (by default) after they were made."""
    delay = F.unix_micros("loaded_at") - F.unix_micros("moved_at")
    return (moves.where(delay >= min_delay_micros)
            .select("id", "moved_at", "loaded_at",
                    F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))


def latest_move_per_slot(moves: DataFrame) -> DataFrame:
    """The latest move out of each source slot (ties to the larger id), and the move count."""
    latest = F.max(F.struct("moved_at", "id", "spots", "target_week")).alias("latest")
    return (moves.groupBy(*SOURCE_SLOT)
            .agg(latest, F.count(F.lit(1)).alias("moves"))
            .select(*SOURCE_SLOT, "latest.id", "latest.moved_at", "latest.spots",
                    "latest.target_week", "moves"))


def doubled_moves(moves: DataFrame) -> DataFrame:
    """Move contents shared by two or more move ids (NULLs compare equal)."""
    return (moves.groupBy(*MOVE_CONTENT)
            .agg(F.count(F.lit(1)).alias("move_count"), F.min("id").alias("min_id"),
                 F.max("id").alias("max_id"))
            .where(F.col("move_count") >= 2))


def unbalanced_moves(ledger: DataFrame) -> DataFrame:
    """Pending moves whose ledger entries do not net to zero or whose credit has no week.

    ``ledger`` is :func:`spotflow.operators.moves.ledger_entries` output.
    """
    is_debit = F.col("side") == "debit"
    per_move = ledger.groupBy("move_id").agg(
        F.coalesce(F.sum(F.when(is_debit, F.col("spots"))), F.lit(0)).alias("debit_spots"),
        F.max(F.when(~is_debit, F.col("spots"))).alias("credit_spots"),
        F.max(F.when(~is_debit, F.col("week_start"))).alias("credit_week_start"))
    return (per_move.where(((F.col("debit_spots") + F.col("credit_spots")) != 0)
                           | F.col("credit_week_start").isNull())
            .select(F.col("move_id").alias("id"), "debit_spots", "credit_spots",
                    "credit_week_start"))


def move_target_shapes(moves: DataFrame) -> DataFrame:
    """Moves and spots per combination of set target fields and processed state."""
    return (moves.groupBy(
        F.col("target_package_vehicle_id").isNotNull().alias("has_target_package_vehicle"),
        F.col("target_order_detail_week_id").isNotNull().alias("has_target_week_id"),
        F.col("target_order_spot_id").isNotNull().alias("has_target_spot"),
        F.col("target_week").isNotNull().alias("has_target_week"),
        "is_inventory_processed")
        .agg(F.count(F.lit(1)).alias("moves"),
             F.sum(F.col("spots").cast("bigint")).alias("spots")))


def renumber(rows: DataFrame, order_by: tuple[str, ...], partitions: int | None = None,
             name: str = "new_id", existing: DataFrame | None = None) -> DataFrame:
    """Dense ids from 1 in ``order_by`` order, as an identity column would assign them.

    With ``existing`` (a table whose ``name`` column holds ids already given),
    numbering continues after its largest id, as an identity column does for
    newly inserted rows.

    Rows are range-partitioned and sorted on the ordering key, then cut from
    their lineage with a reliable checkpoint so that both passes below see the
    very same partitions. Each row's id is its position inside its partition
    plus the count of rows in earlier partitions; the offsets table has one
    row per partition, so it is small by construction. ``order_by`` must be
    unique per row for the numbering to be deterministic.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (rows.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
               .checkpoint())
    tagged = ordered.withColumn("_row_id", F.monotonically_increasing_id()).select(
        "*", F.shiftright("_row_id", 33).alias("_part"),
        F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_position"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
                       .alias("_offset")))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    start = F.lit(0)
    if existing is not None:
        start = F.coalesce(existing.select(F.max(name)).scalar(), F.lit(0))
    return numbered.select(*rows.columns,
                           (start + F.col("_offset") + F.col("_position") + 1).alias(name))


def move_chains(moves: DataFrame) -> DataFrame:
    """Every order spot moved more than once, one row per move in the order it was made.

    Each row is one step of the spot's path: the slot it left, the slot or week
    it went to, and its step number (1 for the first move, by ``moved_at`` then
    ``id``) out of ``moves`` steps. Steps are numbered without a window over the
    spot, so a spot moved millions of times never lands in one task: all moves
    get a dense number in (spot, moved_at, id) order by :func:`renumber`, and a
    step is that number minus the first number of its spot, found with a
    partially aggregated group-by.
    """
    spotted = moves.where(F.col("source_order_spot_id").isNotNull()).select(
        "source_order_spot_id", "moved_at", "id", "source_package_vehicle_id",
        "source_order_detail_week_id", "target_package_vehicle_id",
        "target_order_detail_week_id", "target_order_spot_id", "target_week", "spots")
    numbered = renumber(spotted, ("source_order_spot_id", "moved_at", "id"), name="_n")
    chains = (numbered.groupBy("source_order_spot_id")
              .agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("moves"))
              .where(F.col("moves") >= 2))
    return numbered.join(chains, "source_order_spot_id").select(
        "source_order_spot_id", (F.col("_n") - F.col("_first") + 1).alias("step"), "moves",
        F.col("id").alias("move_id"), "moved_at", "source_package_vehicle_id",
        "source_order_detail_week_id", "target_package_vehicle_id",
        "target_order_detail_week_id", "target_order_spot_id", "target_week", "spots")
