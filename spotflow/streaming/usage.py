"""The usage of one inventory run, kept current while moves land and are marked as processed.

A usage row depends on moves only through its package vehicle and its spot. So each
micro-batch names the (package vehicle, spot) pairs its moves touch, runs the inventory
calculation for these pairs alone, and logs their new rows under its batch id. A pair's
usage is what the last batch logged for it or, if no move ever touched it, its row in the
base table. A batch that is replayed after a failure overwrites its own folder, so moves
are neither lost nor doubled.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spotflow import schemas
from spotflow.operators import usage as U
from spotflow.session import checkpoint_root
from spotflow.sources.sinks import current_version, read_current, write_version
from spotflow.sources.tables import InventoryTables
from spotflow.streaming.moves import run_stream

PAIR = ["package_vehicle_id", "order_spot_id"]
#: The version of the base table before any batch.
NO_BATCH = -1


@dataclass(frozen=True)
class UsageState:
    """The stored state of one run below ``folder``, and the order tables it is computed from.

    ``tables.package_vehicle_move`` is not read; moves come from the stream.
    """

    tables: InventoryTables
    folder: str
    run_date: dt.date
    days: int

    @property
    def spark(self) -> SparkSession:
        return self.tables.order_spot.sparkSession

    def usage_of(self, moves: DataFrame, **restricted: DataFrame) -> DataFrame:
        tables = replace(self.tables, package_vehicle_move=moves, **restricted)
        return U.inventory_usage(tables, self.run_date, self.days)


def touched_pairs(moves: DataFrame) -> DataFrame:
    """The distinct (package vehicle, spot) pairs that moves take spots from or bring them to."""
    sides = F.explode(F.array(*(F.struct(
        F.col(f"{side}_package_vehicle_id").alias(PAIR[0]),
        F.col(f"{side}_order_spot_id").alias(PAIR[1])) for side in ("source", "target"))))
    return moves.select(sides.alias("pair")).select("pair.*").dropna().distinct()


def known_moves(changes: DataFrame) -> DataFrame:
    """One row per move id; a move is processed once any of its changes says so."""
    others = [F.first(c).alias(c) for c in changes.columns
              if c not in ("id", "is_inventory_processed")]
    latest = changes.groupBy("id").agg(
        F.bool_or("is_inventory_processed").alias("is_inventory_processed"), *others)
    return latest.select(*schemas.PACKAGE_VEHICLE_MOVE.names)


def prepare_usage(state: UsageState) -> None:
    """Write the base table, the usage without any move, unless it is there already."""
    if current_version(state.spark, f"{state.folder}/base") is None:
        no_moves = state.spark.createDataFrame([], schemas.PACKAGE_VEHICLE_MOVE)
        write_version(state.usage_of(no_moves), f"{state.folder}/base", NO_BATCH)


def apply_changes(state: UsageState, batch: DataFrame, batch_id: int) -> None:
    """Recompute the usage that a batch of move changes affects, and log it under ``batch_id``.

    The batch itself is stored first, as later batches need the moves that share a pair
    with theirs. Each affected pair gets one log row with all its usage rows (the booked
    one and one per week its spots moved to), none if it has no usage.
    """
    checkpoint_root(state.spark)
    batch.write.mode("overwrite").parquet(f"{state.folder}/moves/batch_id={batch_id}")
    changes = (state.spark.read.schema(f"{schemas.PACKAGE_VEHICLE_MOVE.toDDL()}, batch_id long")
               .parquet(f"{state.folder}/moves").where(F.col("batch_id") <= batch_id))
    pairs = touched_pairs(changes.where(F.col("batch_id") == batch_id)).checkpoint()

    related = None
    for side in ("source", "target"):
        names = [pairs[name].alias(f"{side}_{name}") for name in PAIR]
        found = changes.join(pairs.select(*names), [f"{side}_{name}" for name in PAIR], "left_semi")
        related = found if related is None else related.unionByName(found)
    moves = known_moves(related.drop("batch_id")).checkpoint()

    tables = state.tables
    rows = state.usage_of(
        moves,
        order_spot=tables.order_spot.join(
            pairs.select(F.col("order_spot_id").alias("id")).distinct(), "id", "left_semi"),
        package_vehicle=tables.package_vehicle.join(
            pairs.select(F.col("package_vehicle_id").alias("id")).distinct(), "id", "left_semi"))
    usage = rows.groupBy(*PAIR).agg(F.collect_list(F.struct(*schemas.USAGE_COLUMNS)).alias("rows"))
    (pairs.join(usage, PAIR, "left")
     .write.mode("overwrite").parquet(f"{state.folder}/log/batch_id={batch_id}"))


def start_usage_stream(changes: DataFrame, state: UsageState, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the usage of ``state`` current from a stream of move changes.

    A change is a whole move row: it lands with its processed flag false and comes again
    with the flag true when a run has processed it. Changes may come late, repeatedly and in
    any order.
    """
    prepare_usage(state)
    writer = (changes.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: apply_changes(state, batch, batch_id)))
    return run_stream(writer, available_now)


def current_usage(state: UsageState) -> DataFrame:
    """The usage rows with every change applied so far: base rows and the last logged ones."""
    folded = current_version(state.spark, f"{state.folder}/base")
    base = read_current(state.spark, f"{state.folder}/base", schemas.USAGE)
    try:
        log = state.spark.read.parquet(f"{state.folder}/log").where(F.col("batch_id") > folded)
    except AnalysisException:  # no batch yet
        return base
    last = log.groupBy(*PAIR).agg(F.max(F.struct("batch_id", "rows")).alias("last"))
    return (base.join(last.select(*PAIR), PAIR, "left_anti").select(*schemas.USAGE_COLUMNS)
            .unionByName(last.select(F.inline("last.rows"))))


def fold_usage(state: UsageState) -> int | None:
    """Fold the log of a stopped stream into a new base table; returns the last batch in it.

    Reads then stop growing with the number of batches. Folded log folders stay in place.
    """
    try:
        last = state.spark.read.parquet(f"{state.folder}/log").agg(F.max("batch_id")).first()[0]
    except AnalysisException:
        return None
    if last > current_version(state.spark, f"{state.folder}/base"):
        write_version(current_usage(state), f"{state.folder}/base", last)
    return last
