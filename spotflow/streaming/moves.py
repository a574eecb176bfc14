"""Streaming jobs over spot moves as they land.

The move table arrives as a stream of Parquet files in landing order. Every
job de-duplicates move ids with Spark's stateful ``dropDuplicates`` (a move id
that lands twice counts once, across batches and restarts) and keeps its
progress in a checkpoint folder, so a restarted query resumes where it
stopped without losing or doubling rows.

Keyed running totals are stored as an *increment log*: each micro-batch
writes its per-key increments into its own ``batch_id`` partition with
overwrite, so a batch replayed after a failure replaces, never doubles, its
increments. The current totals are the sum of the log per key. So that
reading the totals does not grow with the number of batches ever run, the
log can be compacted: :func:`compact_increment_log` folds every batch so far
into a versioned totals table, and readers then add only the later batch
partitions (pruned by ``batch_id``) to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spotflow import schemas
from spotflow.functions.columns import utc_day
from spotflow.operators import moves as mv
from spotflow.sources.sinks import current_version, read_current, write_version

#: Keys and summed columns of the two running totals kept as increment logs.
SLOT_TOTAL_SUMS = ("moved_from", "moved_to")
DAILY_KEYS = ("moved_day",)
DAILY_SUMS = ("moves", "spots", "pending")


def read_move_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The move table as a stream of landed Parquet files, oldest file first."""
    return (spark.readStream.schema(schemas.PACKAGE_VEHICLE_MOVE)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def run_stream(writer, available_now: bool) -> StreamingQuery:
    """Start a stream; with ``available_now`` it ends once it has read all that is there."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def start_move_ledger(moves: DataFrame, weeks: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append the ledger entries of each newly landed pending move to ``sink``.

    A stream-static join looks the week starts up in ``weeks``
    (``order_detail_week``). The Parquet file sink commits each batch exactly
    once through its metadata log. Only pending moves enter the de-duplication
    state (copies of an id are identical), so the state grows with pending
    moves, not with every move ever landed.
    """
    entries = mv.ledger_entries(mv.pending_moves(moves).dropDuplicates(["id"]),
                                weeks).drop("side")
    writer = (entries.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return run_stream(writer, available_now)


def increment_log_writer(log: str, increments: Callable[[DataFrame], DataFrame]
                         ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``increments(batch)`` into ``log/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        increments(batch).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
    return write


def start_increment_log(moves: DataFrame, log: str, checkpoint: str,
                        increments: Callable[[DataFrame], DataFrame],
                        available_now: bool = True) -> StreamingQuery:
    """De-duplicate move ids, then log each batch's per-key increments."""
    writer = (moves.dropDuplicates(["id"]).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(increment_log_writer(log, increments)))
    return run_stream(writer, available_now)


def slot_increments(batch: DataFrame) -> DataFrame:
    """Per-slot spots moved out and in, over one batch of distinct moves."""
    return mv.slot_move_totals(batch).drop("net")


def logged_totals(spark: SparkSession, log: str, keys: tuple[str, ...], sums: tuple[str, ...],
                  compacted: str | None = None) -> DataFrame:
    """Per-key sums of an increment log, starting from its compacted table when there is one.

    Only batch partitions after the last compacted batch are read (the
    ``batch_id`` filter prunes the rest), so the cost follows the batches
    since the last compaction, not all batches ever run.
    """
    rows = spark.read.parquet(log)
    folded = current_version(spark, compacted) if compacted else None
    if folded is not None:
        base = read_current(spark, compacted, rows.drop("batch_id").schema)
        rows = base.unionByName(rows.where(F.col("batch_id") > F.lit(folded)).drop("batch_id"))
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def compact_increment_log(spark: SparkSession, log: str, compacted: str,
                          keys: tuple[str, ...], sums: tuple[str, ...],
                          through_batch: int | None = None) -> int | None:
    """Fold the batches of ``log`` up to ``through_batch`` into a new version of ``compacted``.

    ``through_batch`` defaults to the batch before the newest one in the log,
    since the newest may still be being written by a running stream; pass the
    last committed batch id of a stopped or finished stream to fold all. The
    version number is the last batch folded in, and the pointer moves only
    after the new version is written, so readers see the old or the new
    totals, never a mix. A replayed batch rewrites the same increments as its
    first run (the file source replays the same files), so folding it early
    changes nothing. Returns the last folded batch (None when none is, also
    when the log has no batch yet).
    Old batch partitions stay in place; they are no longer read.
    """
    try:
        rows = spark.read.parquet(log)
    except AnalysisException:
        return current_version(spark, compacted)
    last = through_batch
    if last is None:
        newest = rows.select(F.max("batch_id")).first()[0]
        last = None if newest is None or newest < 1 else newest - 1
    folded = current_version(spark, compacted)
    if last is None or (folded is not None and last <= folded):
        return folded
    new_rows = rows.where(F.col("batch_id") <= F.lit(last))
    if folded is not None:
        new_rows = new_rows.where(F.col("batch_id") > F.lit(folded))
    merged = new_rows.drop("batch_id")
    if folded is not None:
        merged = read_current(spark, compacted, merged.schema).unionByName(merged)
    totals = merged.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    write_version(totals, compacted, int(last))
    return int(last)


def current_slot_totals(spark: SparkSession, log: str, compacted: str | None = None
                        ) -> DataFrame:
    """Running per-slot totals: the increment log (after its compacted table) summed per slot."""
    return (logged_totals(spark, log, mv.SLOT, SLOT_TOTAL_SUMS, compacted)
            .withColumn("net", F.col("moved_to") - F.col("moved_from")))


def daily_increments(batch: DataFrame) -> DataFrame:
    """Moves, spots and pending moves per UTC day the move was made, over one batch."""
    return batch.groupBy(utc_day("moved_at").alias("moved_day")).agg(
        F.count(F.lit(1)).alias("moves"), F.sum(F.col("spots").cast("bigint")).alias("spots"),
        F.count(F.when(F.col("is_inventory_processed") == F.lit(False), 1)).alias("pending"))


def current_daily_counts(spark: SparkSession, log: str, compacted: str | None = None
                         ) -> DataFrame:
    """Per-day counts after every landed row, however late it landed."""
    totals = logged_totals(spark, log, DAILY_KEYS, DAILY_SUMS, compacted)
    return totals.withColumn("spots", F.coalesce(F.col("spots"), F.lit(0)))


def start_hourly_counts(moves: DataFrame, sink: str, checkpoint: str,
                        delay: str = "2 hours", available_now: bool = True) -> StreamingQuery:
    """Hourly move counts by event time with a watermark; rows later than ``delay`` drop.

    Append mode emits each hour once, when the watermark passes its end, to
    the exactly-once Parquet file sink. Copies of a move id within the
    watermark count once.
    """
    counted = (moves.withWatermark("moved_at", delay)
               .dropDuplicatesWithinWatermark(["id"])
               .groupBy(F.window("moved_at", "1 hour").alias("hour"))
               .agg(F.count(F.lit(1)).alias("moves"),
                    F.sum(F.col("spots").cast("bigint")).alias("spots"))
               .select(F.col("hour.start").alias("hour_start"),
                       F.col("hour.end").alias("hour_end"), "moves", "spots"))
    writer = (counted.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return run_stream(writer, available_now)
