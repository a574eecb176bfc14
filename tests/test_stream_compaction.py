"""Compaction of the streaming increment logs: totals stay exact before and after folding."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from spotflow import schemas
from spotflow.operators import moves as mv
from spotflow.streaming import moves as SM


def _daily(rows):
    """Brute-force per-day counts over made-up move tuples (id, day, spots, pending)."""
    seen, out = set(), {}
    for move_id, day, spots, pending in rows:
        if move_id in seen:
            continue
        seen.add(move_id)
        m, s, p = out.get(day, (0, 0, 0))
        out[day] = (m + 1, s + (spots or 0), p + (1 if pending is True else 0))
    return out


def _move_rows(items):
    t0 = dt.datetime(2026, 3, 2, 9, 0)
    return [(i, 1, 2, 10, 11, 100 + i, 200 + i, None, spots, False if pending else True,
             t0 + dt.timedelta(days=day), t0 + dt.timedelta(days=day, hours=1))
            for i, day, spots, pending in items]


def _counts(df):
    return {r.moved_day.toordinal() - dt.date(2026, 3, 2).toordinal(): (r.moves, r.spots, r.pending)
            for r in df.collect()}


def test_stream_then_compact_then_more_batches(spark):
    root = tempfile.mkdtemp(prefix="spotflow-compact-")
    landing, log = os.path.join(root, "landing"), os.path.join(root, "log")
    checkpoint, compacted = os.path.join(root, "checkpoint"), os.path.join(root, "compacted")
    # made-up moves: ids 1-6 over three days, id 3 landing twice, one NULL spot count
    first = [(1, 0, 2, True), (2, 0, 3, False), (3, 1, None, True)]
    second = [(3, 1, None, True), (4, 1, 5, True), (5, 2, 1, False)]
    third = [(6, 0, 7, True), (2, 0, 3, False)]
    landed = []
    for n, items in enumerate([first, second]):
        spark.createDataFrame(_move_rows(items), schemas.PACKAGE_VEHICLE_MOVE).coalesce(1) \
            .write.parquet(os.path.join(landing, f"part={n}"))
        landed += items
    stream = SM.read_move_stream(spark, os.path.join(landing, "*"))
    query = SM.start_increment_log(stream, log, checkpoint, SM.daily_increments)
    last = query.lastProgress["batchId"]
    assert _counts(SM.current_daily_counts(spark, log)) == _daily(landed)

    folded = SM.compact_increment_log(spark, log, compacted, SM.DAILY_KEYS, SM.DAILY_SUMS,
                                      through_batch=last)
    assert folded == last
    assert _counts(SM.current_daily_counts(spark, log, compacted)) == _daily(landed)
    assert SM.compact_increment_log(spark, log, compacted, SM.DAILY_KEYS, SM.DAILY_SUMS,
                                    through_batch=last) == last

    spark.createDataFrame(_move_rows(third), schemas.PACKAGE_VEHICLE_MOVE).coalesce(1) \
        .write.parquet(os.path.join(landing, "part=2"))
    landed += third
    SM.start_increment_log(SM.read_move_stream(spark, os.path.join(landing, "*")), log,
                           checkpoint, SM.daily_increments)
    assert _counts(SM.current_daily_counts(spark, log, compacted)) == _daily(landed)
    assert _counts(SM.current_daily_counts(spark, log)) == _daily(landed)


def test_default_compaction_leaves_the_newest_batch_and_replays_change_nothing(spark):
    root = tempfile.mkdtemp(prefix="spotflow-compact-")
    log, compacted = os.path.join(root, "log"), os.path.join(root, "compacted")
    # made-up per-slot increments of four batches, slot (1, 10, 100) in all of them
    batches = {0: [(1, 10, 100, 2, 0), (2, 20, 200, 0, 1)],
               1: [(1, 10, 100, 1, 1)],
               2: [(1, 10, 100, 0, 4), (3, 30, 300, 5, 0)],
               3: [(1, 10, 100, 1, 0)]}
    ddl = "package_vehicle_id bigint, order_detail_week_id bigint, order_spot_id bigint, " \
          "moved_from bigint, moved_to bigint"

    def write(batch_id):
        spark.createDataFrame(batches[batch_id], ddl).write.mode("overwrite").parquet(
            f"{log}/batch_id={batch_id}")

    def want(upto):
        out = {}
        for b in range(upto + 1):
            for pv, wk, sp, f, t in batches[b]:
                a, c = out.get((pv, wk, sp), (0, 0))
                out[(pv, wk, sp)] = (a + f, c + t)
        return out

    def got(with_compacted):
        df = SM.current_slot_totals(spark, log, compacted if with_compacted else None)
        assert all(r.net == r.moved_to - r.moved_from for r in df.collect())
        return {tuple(r[c] for c in mv.SLOT): (r.moved_from, r.moved_to) for r in df.collect()}

    assert SM.compact_increment_log(spark, log, compacted, mv.SLOT, SM.SLOT_TOTAL_SUMS) is None
    for b in range(4):
        write(b)
    assert SM.compact_increment_log(spark, log, compacted, mv.SLOT, SM.SLOT_TOTAL_SUMS) == 2
    assert got(True) == want(3) == got(False)
    write(1)
    write(3)
    assert got(True) == want(3)
    batches[4] = [(2, 20, 200, 3, 3)]
    write(4)
    assert SM.compact_increment_log(spark, log, compacted, mv.SLOT, SM.SLOT_TOTAL_SUMS) == 3
    assert got(True) == want(4) == got(False)
