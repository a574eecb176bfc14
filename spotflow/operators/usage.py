"""The inventory usage calculation.

For a run date and a day count, every booked spot of an eligible order is
counted once against each vehicle of its package, net of moves; spots moved
into a week inside the horizon are counted again on their source vehicle; and
finally the pending moves recorded in the ledger are undone where they match.

Join order is chosen for scale. The small dimension chain (week, detail,
header, package) is joined and filtered first, so the largest table,
``order_spot``, is filtered on its run date in the Parquet scan and then
shuffled once per join key. Moves are gathered by spot and joined to the spots
themselves. The one-to-many package expansion comes last, and each of its rows
picks its own moves, so the many wide usage rows are neither shuffled nor
sorted again. Hot keys (a blanket week, a popular package) bring many spots into
one task, below the size at which adaptive execution splits a partition. So spots
stream past a hash table of the weeks or package lines, whose keys are seldom
stored twice, and a task's memory does not depend on how popular a key is.
Nothing here is broadcast by hint, so Spark's size checks decide.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotflow import schemas
from spotflow.functions.columns import (effective_end_date, in_horizon, net_multiplier,
                                        period_end, reported_spot_type, whole_seconds)
from spotflow.operators import moves as mv
from spotflow.sources.tables import InventoryTables

#: Order statuses the usage job counts.
COUNTED_ORDER_STATUSES = (1, 2)
#: Package types the usage job leaves out.
EXCLUDED_PACKAGE_TYPES = (6,)

PACKAGE_VEHICLE_COLUMNS = ("package_vehicle_id", "start_time", "end_time", *schemas.WEEKDAYS,
                           "start_date", "end_date", "vehicle_id", "spot_type_id")
ORDER_COLUMNS = ("spot_length", "company_type_id", "scheduler_type_id", "order_status_id",
                 "non_spot", "order_header_id")


def distinct_spots(spots: DataFrame) -> DataFrame:
    """One row per spot id; stored rows that repeat an id are identical copies."""
    return mv.one_row_per_id(spots)


def eligible_orders(headers: DataFrame, statuses=COUNTED_ORDER_STATUSES) -> DataFrame:
    """Non-flex orders in a counted status; a NULL flex flag does not pass."""
    return headers.where((F.col("is_flex") == F.lit(False))
                         & F.col("order_status_id").isin(*statuses))


def eligible_packages(packages: DataFrame, excluded=EXCLUDED_PACKAGE_TYPES) -> DataFrame:
    """Packages whose type the usage job counts."""
    return packages.where(~F.col("package_type_id").isin(*excluded))


def order_weeks(tables: InventoryTables, *, eligible_only: bool) -> DataFrame:
    """Order weeks with their detail and header columns; weeks of a missing detail or header drop.

    With ``eligible_only`` the headers are filtered to counted orders and the
    detail's package must exist and be of a counted type.
    """
    headers = tables.order_header
    if eligible_only:
        headers = eligible_orders(headers)
    headers = headers.select(F.col("id").alias("order_header_id"), "company_type_id",
                             "scheduler_type_id", "order_status_id", "is_flex")
    details = tables.order_detail.select(
        F.col("id").alias("order_detail_id"), "order_header_id", "package_id",
        F.col("length").alias("spot_length"), "non_spot")
    if eligible_only:
        packages = eligible_packages(tables.ad_package).select(F.col("id").alias("package_id"))
        details = details.join(packages, "package_id", "left_semi")
    weeks = tables.order_detail_week.select(
        F.col("id").alias("order_detail_week_id"), "order_detail_id",
        F.col("start_date").alias("week_start_date"), F.col("end_date").alias("week_end_date"))
    return weeks.join(details, "order_detail_id").join(headers, "order_header_id")


def package_vehicle_lines(tables: InventoryTables) -> DataFrame:
    """Package vehicles of known vehicles, shaped as usage columns.

    Times become whole seconds, an open end date reads 2050-01-01, and the spot
    type is NULL when the type counts in the avails report.
    """
    spot_types = tables.spot_type.select(F.col("id").alias("spot_type_id"),
                                         "include_in_avails_report")
    vehicles = tables.vehicle.select(F.col("id").alias("vehicle_id"))
    pv = (tables.package_vehicle
          .join(vehicles, "vehicle_id", "left_semi")
          .join(spot_types, "spot_type_id", "left"))
    return pv.select(
        F.col("id").alias("package_vehicle_id"), "package_id",
        whole_seconds(F.col("start_time")).alias("start_time"),
        whole_seconds(F.col("end_time")).alias("end_time"),
        *schemas.WEEKDAYS, "start_date",
        effective_end_date(F.col("end_date")).alias("end_date"),
        F.col("spot_multiplier").alias("base_multiplier"), "vehicle_id",
        reported_spot_type(F.col("include_in_avails_report"),
                           F.col("spot_type_id")).alias("spot_type_id"))


def order_spot_facts(tables: InventoryTables) -> DataFrame:
    """One row per spot whose week, detail and header exist, with their stored columns."""
    spots = distinct_spots(tables.order_spot).select(
        F.col("id").alias("order_spot_id"), "order_detail_week_id", "run_date")
    facts = spots.join(order_weeks(tables, eligible_only=False), "order_detail_week_id")
    return facts.select("order_spot_id", "run_date", "order_detail_week_id", "week_start_date",
                        "week_end_date", "order_detail_id", "package_id", "spot_length",
                        "non_spot", "order_header_id", "company_type_id", "scheduler_type_id",
                        "order_status_id", "is_flex")


def spot_vehicle_candidates(tables: InventoryTables, spots: DataFrame | None = None,
                            keep: tuple[str, ...] = ()) -> DataFrame:
    """Every eligible pairing of a spot with a package vehicle of its detail's package.

    ``spots`` defaults to all distinct spots; pass a filtered spot table to
    restrict it (the filter is then pushed into the scan). Its columns ``keep`` stay.
    """
    if spots is None:
        spots = distinct_spots(tables.order_spot)
    spots = spots.select(F.col("id").alias("order_spot_id"), "order_detail_week_id", "run_date",
                         *keep)
    weeks = order_weeks(tables, eligible_only=True)
    return (spots.join(weeks.hint("shuffle_hash"), "order_detail_week_id")
            .join(package_vehicle_lines(tables).hint("shuffle_hash"), "package_id"))


def booked_usage(tables: InventoryTables, run_date: dt.date, days: int,
                 keep_run_date: bool = False) -> DataFrame:
    """Usage of spots that run in the horizon, net of every recorded move.

    One row per spot running from ``run_date`` to ``run_date + days`` and
    package vehicle of its package. The multiplier is the package vehicle's,
    less spots moved out of the slot, plus spots moved into it, over all moves
    processed or not. With ``keep_run_date`` each row also carries its spot's
    ``run_date``, so checks on it need no second join to the spot table.
    """
    spots = distinct_spots(tables.order_spot.where(in_horizon(F.col("run_date"), run_date, days)))
    rows = _booked_rows(tables, spots)
    return rows if keep_run_date else rows.drop("run_date")


def slots_by_spot(moves: DataFrame) -> DataFrame:
    """``moved_slots`` per spot: the spots that each move took out of or into one of its slots.

    Copies of a move have the same spots, so they meet and merge here, without a shuffle of
    their own. A spot has few moves: its rows pick and add up those of their slot.
    """
    sides = mv.slot_sides(moves.where(mv.slot_complete("source") | mv.slot_complete("target")),
                          keep=("id",))
    return sides.groupBy("order_spot_id").agg(F.collect_set(F.struct(
        "id", "package_vehicle_id", "order_detail_week_id", "moved_from", "moved_to"))
        .alias("moved_slots"))


def slots_of_own_week() -> Column:
    """The ``moved_slots`` in the order week of their spot, without what only told them apart."""
    own = F.filter("moved_slots", lambda slot: (
        slot.order_detail_week_id == F.col("order_detail_week_id")))
    return F.transform(own, lambda slot: F.struct(slot.package_vehicle_id, slot.moved_from,
                                                  slot.moved_to))


def moved_spots(side: str) -> Column:
    """The ``side`` ('moved_from' or 'moved_to') of a row's package vehicle in ``moved_slots``."""
    slots = F.filter("moved_slots", lambda slot: (
        slot.package_vehicle_id == F.col("package_vehicle_id")))
    none = F.lit(0).cast("bigint")
    return F.aggregate(slots, none, lambda total, slot: total + F.coalesce(slot[side], none))


def _booked_rows(tables: InventoryTables, spots: DataFrame, components: bool = False,
                 ledger: DataFrame | None = None) -> DataFrame:
    """Booked usage rows of the given spots, with the spot's run date kept.

    With ``components`` the parts of the multiplier are kept as well: the
    package vehicle's ``base_spots`` and the slot's ``moved_out_spots`` and
    ``moved_in_spots`` (0 when the slot has no move). With a ``ledger`` by spot
    (:func:`ledger_by_spot`) each row carries its spot's entries.
    """
    by_spot = {"moved_slots": slots_by_spot(tables.package_vehicle_move)}
    if ledger is not None:
        by_spot["ledger"] = ledger
    for entries in by_spot.values():
        spots = spots.join(entries.withColumnRenamed("order_spot_id", "id"), "id", "left")
    spots = spots.withColumn("moved_slots", slots_of_own_week())
    candidates = spot_vehicle_candidates(tables, spots, keep=tuple(by_spot))
    joined = candidates.withColumns({side: moved_spots(side) for side in ("moved_from", "moved_to")})
    parts = () if ledger is None else ("ledger",)
    if components:
        parts += (F.col("base_multiplier").cast("bigint").alias("base_spots"),
                  F.coalesce(F.col("moved_from"), F.lit(0)).cast("bigint").alias("moved_out_spots"),
                  F.coalesce(F.col("moved_to"), F.lit(0)).cast("bigint").alias("moved_in_spots"))
    return joined.select(
        "order_spot_id", "package_vehicle_id", "start_time", "end_time", *schemas.WEEKDAYS,
        "start_date", "end_date",
        net_multiplier(F.col("base_multiplier"), F.col("moved_from"),
                       F.col("moved_to")).alias("spot_multiplier"),
        "vehicle_id", "spot_type_id", "spot_length", "week_start_date", "company_type_id",
        "scheduler_type_id", "order_status_id", "non_spot", "order_header_id",
        "order_detail_week_id", "run_date", *parts)


def moved_week_usage(tables: InventoryTables, run_date: dt.date, days: int) -> DataFrame:
    """Usage of spots moved into a week that starts inside the horizon.

    Starts from the moves (far fewer than spot-vehicle pairs) whose target week
    is in the horizon, filtered before the de-duplication on ``id`` (copies are
    identical, so only those moves are shuffled and the filter reaches the
    scan), keeps those whose source slot is an eligible candidate,
    and counts the move's spots on the *source* package vehicle for the target
    week. Rows equal in every column appear once.
    """
    moves = mv.distinct_moves(tables.package_vehicle_move.where(
        F.col("target_week").isNotNull() & in_horizon(F.col("target_week"), run_date, days)))
    return moved_week_rows(tables, moves).distinct()


def moved_week_rows(tables: InventoryTables, moves: DataFrame, keep: tuple[str, ...] = ()
                    ) -> DataFrame:
    """Moved-week usage rows of the given moves (duplicates kept), with their columns ``keep``."""
    spots = tables.order_spot.select(F.col("id").alias("source_order_spot_id"),
                                     F.col("order_detail_week_id").alias("source_order_detail_week_id"))
    # An inner join lets Spark broadcast the few moves; callers drop the copies it may make.
    moves = moves.join(spots, ["source_order_spot_id", "source_order_detail_week_id"])
    weeks = order_weeks(tables, eligible_only=True).withColumnRenamed(
        "order_detail_week_id", "source_order_detail_week_id")
    lines = package_vehicle_lines(tables).withColumnRenamed(
        "package_vehicle_id", "source_package_vehicle_id")
    rows = (moves.join(weeks, "source_order_detail_week_id")
            .join(lines, ["source_package_vehicle_id", "package_id"]))
    return rows.select(
        F.col("source_order_spot_id").alias("order_spot_id"),
        F.col("source_package_vehicle_id").alias("package_vehicle_id"),
        "start_time", "end_time", *schemas.WEEKDAYS,
        F.col("target_week").alias("start_date"),
        period_end(F.col("target_week")).alias("end_date"),
        F.col("spots").cast("bigint").alias("spot_multiplier"),
        "vehicle_id", "spot_type_id", "spot_length",
        F.col("target_week").alias("week_start_date"),
        "company_type_id", "scheduler_type_id", "order_status_id", "non_spot", "order_header_id",
        F.lit(None).cast("bigint").alias("order_detail_week_id"), *keep)


def usage_rows(tables: InventoryTables, run_date: dt.date, days: int) -> DataFrame:
    """Booked rows and moved-week rows, as one bag, before the ledger adjustment."""
    return booked_usage(tables, run_date, days).unionByName(
        moved_week_usage(tables, run_date, days))


def ledger_by_spot(ledger: DataFrame) -> DataFrame:
    """``ledger`` per spot: its entries, summed by package vehicle and week start.

    Entries with a NULL package vehicle, spot or week start match nothing and are left out.
    Few entries share a key, so they are shuffled before any are summed: a task that still
    sorts moves and weeks for their join need not hold a table of sums as well.
    """
    key = ["order_spot_id", "package_vehicle_id", "week_start"]
    return (ledger.dropna(subset=key).repartition(*key)
            .groupBy(*key).agg(F.sum("spots").alias("spots"))
            .groupBy("order_spot_id")
            .agg(F.collect_list(F.struct(*key[1:], "spots")).alias("ledger")))


def ledger_spots(anchor: str) -> Column:
    """What a usage row matches in its spot's ``ledger`` (0 when nothing).

    An entry matches a row with the same package vehicle when the row's ``anchor`` date lies
    in the entry's seven-day week. Overlapping weeks add up.
    """
    if anchor not in ("start_date", "week_start_date"):
        raise ValueError(f"anchor must be 'start_date' or 'week_start_date', not {anchor!r}")
    matched = F.filter("ledger", lambda entry: (
        entry.package_vehicle_id == F.col("package_vehicle_id"))
        & F.col(anchor).between(entry.week_start, period_end(entry.week_start)))
    none = F.lit(0).cast("bigint")
    return F.coalesce(F.aggregate(matched, none, lambda total, entry: total + F.coalesce(
        entry.spots, none)), none)


def apply_pending_moves(booked: DataFrame, moved: DataFrame, ledger: DataFrame,
                        anchor: str = "start_date") -> DataFrame:
    """Booked and moved-week rows with their ``ledger_spots`` taken off the multiplier.

    ``ledger`` comes from :func:`ledger_by_spot`; booked rows carry their entries already.
    Each spot has one row there, so the usage row count never changes.
    """
    rows = booked.unionByName(moved.join(ledger, "order_spot_id", "left"))
    matched = rows.withColumn("ledger_spots", ledger_spots(anchor)).drop("ledger")
    return matched.withColumn("spot_multiplier", F.col("spot_multiplier") - F.col("ledger_spots"))


def pending_ledger(tables: InventoryTables) -> DataFrame:
    """The pending moves' ledger, by spot."""
    return ledger_by_spot(mv.ledger_from_table(tables.package_vehicle_move,
                                               tables.order_detail_week))


def empty_usage(tables: InventoryTables) -> DataFrame:
    """No usage rows, with the full usage schema."""
    spark = tables.order_spot.sparkSession
    return spark.createDataFrame([], schemas.USAGE)


def inventory_usage(tables: InventoryTables, run_date: dt.date | None, days: int | None = 0,
                    spots_moved: int | None = 0, anchor: str = "start_date") -> DataFrame:
    """The whole inventory procedure for one run date and day count.

    Booked and moved-week usage rows, then pending moves undone where the
    ledger matches on ``anchor``. A NULL run date, a negative or NULL day count,
    or a ``spots_moved`` mode other than 0 gives no rows with the full schema.
    Zero days means the single day ``run_date``.
    """
    if spots_moved is None or spots_moved != 0 or run_date is None or days is None or days < 0:
        return empty_usage(tables)
    ledger = pending_ledger(tables)
    spots = distinct_spots(tables.order_spot.where(in_horizon(F.col("run_date"), run_date, days)))
    booked = _booked_rows(tables, spots, ledger=ledger).drop("run_date")
    moved = moved_week_usage(tables, run_date, days)
    return apply_pending_moves(booked, moved, ledger, anchor).select(*schemas.USAGE_COLUMNS)


def covering_runs(day: Column, first_run: dt.date, runs: int, step_days: int,
                  days: int) -> Column:
    """Run dates, among ``runs`` runs every ``step_days`` from ``first_run``, whose horizon
    ``[run, run + days]`` contains ``day``.

    Pure arithmetic on the day number, so assigning rows to runs needs neither
    a join against a run table nor a broadcast.
    """
    offset = F.datediff(day, F.lit(first_run))
    lowest = F.greatest(F.ceil((offset - F.lit(days)) / F.lit(step_days)), F.lit(0))
    highest = F.least(F.floor(offset / F.lit(step_days)), F.lit(runs - 1))
    indices = F.when(lowest <= highest, F.sequence(lowest.cast("int"), highest.cast("int")))
    return F.transform(F.coalesce(indices, F.array().cast("array<int>")),
                       lambda k: F.date_add(F.lit(first_run), k * step_days))


def inventory_usage_runs(tables: InventoryTables, first_run: dt.date, runs: int,
                         step_days: int, days: int, anchor: str = "start_date") -> DataFrame:
    """Usage rows of many independent runs at once, tagged with their ``run_date``.

    Equal to the union over ``k < runs`` of :func:`inventory_usage` with run date
    ``first_run + k * step_days`` and ``days``, but computed in one plan: the
    spots and moves of the overall span are read once, each row is assigned to
    every run whose horizon covers its date, and the ledger adjustment, which
    does not depend on the run, is applied once.
    """
    if runs <= 0 or days < 0:
        return empty_usage(tables).withColumn("run_date", F.lit(None).cast("date"))
    last_end = first_run + dt.timedelta(days=(runs - 1) * step_days + days)
    span = (last_end - first_run).days
    spots = distinct_spots(tables.order_spot.where(in_horizon(F.col("run_date"), first_run, span)))
    ledger = pending_ledger(tables)
    booked = _booked_rows(tables, spots, ledger=ledger).withColumn(
        "run_date", F.explode(covering_runs(F.col("run_date"), first_run, runs, step_days, days)))
    moves = mv.distinct_moves(tables.package_vehicle_move.where(
        F.col("target_week").isNotNull() & in_horizon(F.col("target_week"), first_run, span)))
    moved = moved_week_rows(tables, moves).withColumn(
        "run_date", F.explode(covering_runs(F.col("week_start_date"), first_run, runs,
                                            step_days, days))).distinct()
    return apply_pending_moves(booked, moved, ledger, anchor).select(
        *schemas.USAGE_COLUMNS, "run_date")


def usage_components(tables: InventoryTables, run_date: dt.date, days: int,
                     anchor: str = "start_date") -> DataFrame:
    """The usage rows of one run with the parts their final multiplier is made of.

    Each booked and moved-week row carries ``kind`` ('booked' or 'moved_week'),
    ``base_spots``, ``moved_out_spots``, ``moved_in_spots`` (booked rows only),
    ``moved_week_spots`` (moved-week rows only), ``ledger_spots`` (the pending
    moves undone on it) and the final ``spot_multiplier``, which equals
    base - moved out + moved in + moved week - ledger. The rows and their
    final multipliers are those of :func:`inventory_usage`.
    """
    zero = F.lit(0).cast("bigint")
    spots = distinct_spots(tables.order_spot.where(in_horizon(F.col("run_date"), run_date, days)))
    ledger = pending_ledger(tables)
    booked = (_booked_rows(tables, spots, components=True, ledger=ledger).drop("run_date")
              .withColumns({"moved_week_spots": zero, "kind": F.lit("booked")}))
    moved = moved_week_usage(tables, run_date, days).withColumns({
        "base_spots": zero, "moved_out_spots": zero, "moved_in_spots": zero,
        "moved_week_spots": F.col("spot_multiplier"), "kind": F.lit("moved_week")})
    return apply_pending_moves(booked, moved, ledger, anchor)
