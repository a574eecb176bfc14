"""What past runs reported with the moves known then, beside the same runs with all moves.

Every usage row belongs to a run, so the run's date says which moves it could know. Moves
are summed by the run that first saw them and gathered by spot. A usage row then adds up the
sums that match it twice, once up to its own run and once in full. All runs are thus done in
one plan that reads each table once, and moves are joined to the spots, not to the many more
usage rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotflow.functions.columns import in_horizon, period_end
from spotflow.operators import moves as mv
from spotflow.operators import usage as U
from spotflow.sources.tables import InventoryTables


def first_run_to_know(loaded_at: Column, first_run: dt.date, step_days: int) -> Column:
    """The first run that starts, at midnight, after a move landed."""
    days = F.datediff(F.to_date(loaded_at), F.lit(first_run))
    return F.date_add(F.lit(first_run), F.greatest(
        F.floor(days / F.lit(step_days)) + 1, F.lit(0)).cast("int") * step_days)


def sums_by_spot(amounts: DataFrame, key: tuple[str, ...], name: str) -> DataFrame:
    """``name`` per spot: its spots by ``key`` and the run that first knew them."""
    entry = [*key, "known_from"]
    return (amounts.groupBy("order_spot_id", *entry).agg(F.sum("spots").alias("spots"))
            .groupBy("order_spot_id")
            .agg(F.collect_list(F.struct(*entry, "spots")).alias(name)))


def spots_of(history: str, run_date: str | None = None) -> Column:
    """All spots of a history, or those that the run of ``run_date`` knew; 0 without a history."""
    entries = F.col(history)
    if run_date:
        entries = F.filter(entries, lambda entry: entry.known_from <= F.col(run_date))
    return F.coalesce(F.aggregate(entries, F.lit(0).cast("bigint"),
                                  lambda total, entry: total + entry.spots), F.lit(0))


def usage_as_known(tables: InventoryTables, first_run: dt.date, runs: int, step_days: int,
                   days: int) -> DataFrame:
    """Usage rows of many runs with ``reported`` and ``restated`` multipliers.

    ``reported`` is the multiplier that the run of the row's ``run_date`` gave with the moves
    landed before it, NULL for a row that it did not have; ``restated`` is the one with all
    moves. Runs start every ``step_days`` from ``first_run`` and cover ``days`` more days.
    """
    span = (runs - 1) * step_days + days
    moves = tables.package_vehicle_move.withColumn(
        "known_from", first_run_to_know(F.col("loaded_at"), first_run, step_days))

    def by_run(day: Column) -> Column:
        return F.explode(U.covering_runs(day, first_run, runs, step_days, days)).alias("run_date")

    slots = mv.distinct_moves(moves.where(mv.slot_complete("source") | mv.slot_complete("target")))
    sides = [mv.complete_slot_moves(slots, side).select(
        *[F.col(column).alias(name) for column, name in zip(columns, mv.SLOT)], "known_from",
        (F.col("spots").cast("bigint") * sign).alias("spots"))
        for side, columns, sign in (("source", mv.SOURCE_SLOT, -1), ("target", mv.TARGET_SLOT, 1))]
    netted = sums_by_spot(sides[0].unionByName(sides[1]), mv.SLOT[:2], "moved_slots")
    entries = mv.ledger_entries(mv.distinct_moves(mv.pending_moves(moves)),
                                tables.order_detail_week, keep=("known_from",))
    pending = ("package_vehicle_id", "week_start")
    ledger = sums_by_spot(entries.dropna(subset=["order_spot_id", *pending]), pending, "ledger")

    spots = U.distinct_spots(tables.order_spot.where(
        in_horizon(F.col("run_date"), first_run, span)))
    for by_spot in (netted, ledger):
        spots = spots.join(by_spot.withColumnRenamed("order_spot_id", "id"), "id", "left")
    row = ["package_vehicle_id", "start_date", "vehicle_id", "ledger"]
    base = F.col("base_multiplier").cast("bigint")
    history = F.filter("moved_slots", lambda slot: (
        slot.package_vehicle_id == F.col("package_vehicle_id"))
        & (slot.order_detail_week_id == F.col("order_detail_week_id")))
    booked = (U.spot_vehicle_candidates(tables, spots, keep=("moved_slots", "ledger"))
              .select(*row, base.alias("base"), history.alias("history"),
                      by_run(F.col("run_date")))
              .select(*row, "run_date", (F.col("base") + spots_of("history", "run_date"))
                      .alias("reported"), (F.col("base") + spots_of("history")).alias("restated")))

    to_weeks = mv.distinct_moves(moves.where(in_horizon(F.col("target_week"), first_run, span)))
    moved = U.moved_week_rows(tables, to_weeks, keep=("known_from",))
    same = [column for column in moved.columns if column != "known_from"]
    moved = (moved.groupBy(*same).agg(F.min("known_from").alias("known_from"))
             .join(ledger, "order_spot_id", "left")
             .select(*row, by_run(F.col("week_start_date")), "known_from",
                     F.col("spot_multiplier").alias("restated"))
             .withColumn("reported", F.when(F.col("known_from") <= F.col("run_date"),
                                            F.col("restated"))).drop("known_from"))

    undone = F.filter("ledger", lambda entry: (
        entry.package_vehicle_id == F.col("package_vehicle_id"))
        & F.col("start_date").between(entry.week_start, period_end(entry.week_start)))
    return (booked.unionByName(moved).withColumn("undone", undone)
            .select("run_date", "vehicle_id",
                    (F.col("reported") - spots_of("undone", "run_date")).alias("reported"),
                    (F.col("restated") - spots_of("undone")).alias("restated")))


def restatements(usage: DataFrame) -> DataFrame:
    """Per run and vehicle: spots as reported, as known with all moves, and the change."""
    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint")

    return (usage.groupBy("run_date", "vehicle_id")
            .agg(total("reported").alias("reported_spots"),
                 total("restated").alias("restated_spots"))
            .withColumn("change", F.col("restated_spots") - F.col("reported_spots")))
