"""Usage kept current by batches of move changes equals full runs over the moves known by then."""

import collections
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from spotflow.operators import usage as U
from spotflow.plans.inventory import STANDARD_DAYS, STANDARD_RUN_DATE
from spotflow.session import table_path
from spotflow.sources.tables import load_tables
from spotflow.streaming import usage as S


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture
def state(spark, sf0001, fresh_output):
    tables = load_tables(spark, sf0001)
    return S.UsageState(tables, table_path(spark, "usage"), STANDARD_RUN_DATE, STANDARD_DAYS)


def _full_run(state, moves):
    tables = replace(state.tables, package_vehicle_move=moves)
    return _bag(U.inventory_usage(tables, STANDARD_RUN_DATE, STANDARD_DAYS))


def test_every_batch_leaves_the_usage_of_a_full_run(state):
    moves = state.tables.package_vehicle_move.cache()
    pending = moves.withColumn("is_inventory_processed", F.lit(False))
    done = moves.where("is_inventory_processed")
    third = F.pmod(F.hash("id"), F.lit(3))
    S.prepare_usage(state)
    assert _bag(S.current_usage(state)) == _full_run(state, moves.limit(0))

    S.apply_changes(state, pending.where(third == 0), 0)
    assert _bag(S.current_usage(state)) == _full_run(state, pending.where(third == 0))

    # Some moves come again, and some are marked as processed in the batch that they land in.
    second = pending.where(third < 2).unionByName(done.where(third == 1))
    for _ in range(2):  # a replayed batch changes nothing
        S.apply_changes(state, second, 1)
    known = pending.where(third == 0).unionByName(moves.where(third == 1))
    want = _full_run(state, known)
    assert _bag(S.current_usage(state)) == want
    assert S.fold_usage(state) == 1
    assert _bag(S.current_usage(state)) == want

    S.apply_changes(state, pending.where(third == 2).unionByName(done.where(third != 1)), 2)
    assert _bag(S.current_usage(state)) == _full_run(state, moves)


def test_only_touched_pairs_are_recomputed(spark, state):
    S.prepare_usage(state)
    move = state.tables.package_vehicle_move.where("target_package_vehicle_id IS NULL").limit(1)
    S.apply_changes(state, move, 0)
    logged = spark.read.parquet(f"{state.folder}/log").collect()
    source = move.first()
    assert [(r.package_vehicle_id, r.order_spot_id) for r in logged] == [
        (source.source_package_vehicle_id, source.source_order_spot_id)]
