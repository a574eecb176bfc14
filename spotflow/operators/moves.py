"""Spot moves: de-duplication, per-slot totals and the signed ledger of pending moves.

A *slot* is the triple (package vehicle, order-detail week, order spot). A move
takes spots out of its source slot and puts them into a target slot, a target
week, or both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotflow.functions.columns import signed_spots

SLOT = ("package_vehicle_id", "order_detail_week_id", "order_spot_id")
SOURCE_SLOT = ("source_package_vehicle_id", "source_order_detail_week_id", "source_order_spot_id")
TARGET_SLOT = ("target_package_vehicle_id", "target_order_detail_week_id", "target_order_spot_id")


def one_row_per_id(rows: DataFrame) -> DataFrame:
    """One row per ``id``: rows that repeat an id are identical copies.

    Nearly every id is stored once, so a hash table of them, before and after the
    shuffle, would only hold the whole rows in memory. They are sorted instead, which
    can spill and leaves them in the order that a join on ``id`` needs.
    """
    copies = Window.partitionBy("id").orderBy("id")
    return (rows.withColumn("_earlier_copy", F.lag(F.lit(True)).over(copies))
            .where(F.col("_earlier_copy").isNull()).drop("_earlier_copy"))


def distinct_moves(moves: DataFrame) -> DataFrame:
    """One row per move id; stored rows that repeat an id are identical copies."""
    return one_row_per_id(moves)


def pending_moves(moves: DataFrame) -> DataFrame:
    """Moves whose processed flag is false (a NULL flag is not pending)."""
    return moves.where(F.col("is_inventory_processed") == F.lit(False))


def slot_complete(side: str) -> Column:
    """True when all three slot ids are set on ``side`` ('source' or 'target')."""
    cols = SOURCE_SLOT if side == "source" else TARGET_SLOT
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_slot_moves(moves: DataFrame, side: str) -> DataFrame:
    """Moves with all three slot ids set on ``side`` ('source' or 'target')."""
    return moves.where(slot_complete(side))


def slot_sides(moves: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The complete slots of each move, with the spots it took out of or into them.

    Each move gives a source row and, when its target slot is complete, a target row,
    both with its columns ``keep``. Both come from one pass over ``moves``, which a stream
    would otherwise de-duplicate twice.
    """
    spots, none = F.col("spots").cast("bigint"), F.lit(0).cast("bigint")
    sides = [F.struct(*[F.col(c).alias(name) for c, name in zip(slot, SLOT)],
                      out.alias("moved_from"), into.alias("moved_to"))
             for slot, out, into in ((SOURCE_SLOT, spots, none), (TARGET_SLOT, none, spots))]
    return moves.select(*keep, F.inline(F.array(*sides))).dropna(subset=list(SLOT))


def slot_move_totals(moves: DataFrame) -> DataFrame:
    """Spots moved out of (``moved_from``) and into (``moved_to``) each slot, over all moves.

    ``moves`` must already hold one row per move id. A single grouping sums both
    sides, so the caller needs one join, not two.
    Partial aggregation runs before the shuffle, so a hot slot costs one row
    per task on the wire.
    """
    return (slot_sides(moves).groupBy(*SLOT)
            .agg(F.sum("moved_from").alias("moved_from"), F.sum("moved_to").alias("moved_to"))
            .withColumn("net", F.col("moved_to") - F.col("moved_from")))


def ledger_entries(moves: DataFrame, weeks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Signed ledger of pending moves, with the move id and side (debit or credit) of each entry.

    Per pending move: a debit on the source slot dated at the source week's
    start (only when that week exists), and a credit on the target ids dated at
    ``target_week`` when set, else at the start of the target order week (NULL
    when that id is NULL or unknown). Both sides look their week up through one
    join; entries that need no week go past it.

    ``moves`` must hold one row per move id; ``weeks`` is ``order_detail_week``.
    Both entries of a move also carry its columns ``keep``.
    """
    pending = pending_moves(moves)
    sides = F.explode(F.array(F.lit("debit"), F.lit("credit"))).alias("side")
    entries = pending.select("*", sides)
    is_debit = F.col("side") == "debit"
    entries = entries.select(
        F.col("id").alias("move_id"),
        "side",
        F.when(is_debit, F.col("source_package_vehicle_id"))
         .otherwise(F.col("target_package_vehicle_id")).alias("package_vehicle_id"),
        F.when(is_debit, F.col("source_order_detail_week_id"))
         .otherwise(F.col("target_order_detail_week_id")).alias("order_detail_week_id"),
        F.when(is_debit, F.col("source_order_spot_id"))
         .otherwise(F.col("target_order_spot_id")).alias("order_spot_id"),
        F.when(is_debit, F.col("source_order_detail_week_id"))
         .when(F.col("target_week").isNull(), F.col("target_order_detail_week_id"))
         .alias("_lookup_week_id"),
        F.when(is_debit, F.lit(None).cast("date"))
         .otherwise(F.col("target_week")).alias("_target_week"),
        F.when(is_debit, signed_spots(F.col("spots"), "source"))
         .otherwise(signed_spots(F.col("spots"), "target")).alias("spots"), *keep)
    week_starts = weeks.select(F.col("id").alias("_week_id"),
                               F.col("start_date").alias("_week_start"))
    # Many moves may share a week: they stream past a hash table of weeks, unsorted.
    looked_up = entries.where(F.col("_lookup_week_id").isNotNull()).join(
        week_starts.hint("shuffle_hash"), F.col("_lookup_week_id") == F.col("_week_id"), "left")
    others = entries.where(F.col("_lookup_week_id").isNull())
    return (looked_up.unionByName(others, allowMissingColumns=True)
            .where(~is_debit | F.col("_week_id").isNotNull())
            .select("move_id", "side",
                    *SLOT,
                    F.coalesce(F.col("_target_week"), F.col("_week_start")).alias("week_start"),
                    "spots", *keep))


def move_ledger(moves: DataFrame, weeks: DataFrame) -> DataFrame:
    """The ledger as a bag of (slot, week_start, spots) rows; equal rows all stay."""
    return ledger_entries(moves, weeks).drop("move_id", "side")


def ledger_from_table(moves: DataFrame, weeks: DataFrame) -> DataFrame:
    """The ledger straight from the stored move table (repeated ids included).

    Pending moves are picked before the de-duplication on ``id``. Copies of an
    id are identical, so this equals de-duplicating first, but only pending
    moves cross the shuffle and the processed-flag filter reaches the scan;
    Catalyst cannot move that filter below the de-duplication by itself.
    """
    return move_ledger(distinct_moves(pending_moves(moves)), weeks)

