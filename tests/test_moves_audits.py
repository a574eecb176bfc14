"""Move reports, table audits and staging, checked against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle_check import assert_same_rows, duck_connection
from spotflow.plans import audits as AU
from spotflow.plans import moves as MV

CASES = [
    (MV.ledger_by_week, MV.LEDGER_BY_WEEK_SQL),
    (MV.pending_moves_by_vehicle, MV.PENDING_MOVES_BY_VEHICLE_SQL),
    (MV.late_moves, MV.LATE_MOVES_SQL),
    (MV.latest_move_per_slot, MV.LATEST_MOVE_PER_SLOT_SQL),
    (MV.doubled_moves, MV.DOUBLED_MOVES_SQL),
    (MV.unbalanced_moves, MV.UNBALANCED_MOVES_SQL),
    (MV.move_target_shapes, MV.MOVE_TARGET_SHAPES_SQL),
    (MV.renumber_moves, MV.RENUMBER_MOVES_SQL),
    (MV.move_chain_paths, MV.MOVE_CHAIN_PATHS_SQL),
    (AU.null_violations, AU.NULL_VIOLATIONS_SQL),
    (AU.duplicate_keys, AU.DUPLICATE_KEYS_SQL),
    (AU.orphan_references, AU.ORPHAN_REFERENCES_SQL),
    (AU.week_calendar_violations, AU.WEEK_CALENDAR_VIOLATIONS_SQL),
    (AU.spot_outside_week, AU.SPOT_OUTSIDE_WEEK_SQL),
    (AU.weekday_mismatch_spots, AU.WEEKDAY_MISMATCH_SPOTS_SQL),
    (AU.validity_mismatch_spots, AU.VALIDITY_MISMATCH_SPOTS_SQL),
    (AU.stage_inventory_tables, AU.STAGE_INVENTORY_TABLES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    location = request.getfixturevalue(folder)
    assert_same_rows(query(spark, location), duck_connection(location), sql)


def test_mark_moves_processed_then_rerun_is_a_no_op(spark, sf0001, fresh_output):
    con = duck_connection(sf0001)
    first = MV.mark_moves_processed(spark, sf0001)
    assert_same_rows(first, con, MV.MARK_MOVES_PROCESSED_SQL)
    assert first.where("was_pending").count() > 0
    second = MV.mark_moves_processed(spark, sf0001)
    assert second.where("was_pending").count() == 0
    assert second.count() == first.count()


def test_renumbering_is_dense_with_many_partitions(spark, sf001):
    from spotflow.operators import move_reports as MR
    from spotflow.operators import moves as mv
    from spotflow.sources.tables import read_table
    rows = mv.distinct_moves(read_table(spark, sf001, "package_vehicle_move")).select(
        "id", "loaded_at")
    ids = sorted(r.new_id for r in MR.renumber(rows, ("loaded_at", "id"), partitions=13).collect())
    assert ids == list(range(1, len(ids) + 1))


def test_move_chains_number_a_hot_spot_across_partitions(spark):
    import datetime as dt

    from spotflow.operators import move_reports as MR
    t0 = dt.datetime(2026, 3, 2, 9, 0)
    rows = []
    # made-up moves: spot 7 is moved 500 times (spread over many range partitions),
    # spot 8 twice at the same instant (ties go to the smaller id), spot 9 once, and
    # one move has no source spot at all.
    for i in range(500):
        rows.append((1000 + i, 7, t0 + dt.timedelta(minutes=(i * 37) % 500), 2))
    rows += [(5, 8, t0, 1), (4, 8, t0, 1), (6, 9, t0, 1), (3, None, t0, 1)]
    moves = spark.createDataFrame(
        rows, "id bigint, source_order_spot_id bigint, moved_at timestamp, spots int")
    for name in ("source_package_vehicle_id", "source_order_detail_week_id",
                 "target_package_vehicle_id", "target_order_detail_week_id",
                 "target_order_spot_id"):
        moves = moves.withColumn(name, F.lit(None).cast("bigint"))
    moves = moves.withColumn("target_week", F.lit(None).cast("date"))
    got = {(r.source_order_spot_id, r.step): (r.move_id, r.moves)
           for r in MR.move_chains(moves).collect()}
    want = {}
    for spot in (7, 8):
        mine = sorted((m for m in rows if m[1] == spot), key=lambda m: (m[2], m[0]))
        for step, m in enumerate(mine, start=1):
            want[(spot, step)] = (m[0], len(mine))
    assert got == want
