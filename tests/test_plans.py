"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import re

from spotflow.operators import rollups as R
from spotflow.operators import usage as U
from spotflow.operators.restatements import usage_as_known
from spotflow.plans import inventory as I
from spotflow.plans import records as P
from spotflow.plans import sketches as SK
from spotflow.sources import record_parsers as RP
from spotflow.sources.tables import load_tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_inventory_plan_has_no_cartesian_nested_loop_or_python(spark, sf001):
    usage = U.inventory_usage(load_tables(spark, sf001), I.STANDARD_RUN_DATE, I.STANDARD_DAYS, 0)
    text = plan_text(usage)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert bad not in text, bad


def test_horizon_filter_and_pruning_reach_the_spot_scan(spark, sf001):
    booked = U.booked_usage(load_tables(spark, sf001), I.STANDARD_RUN_DATE, I.STANDARD_DAYS)
    text = plan_text(booked)
    scans = [block for block in text.split("\n\n") if "order_spot.parquet" in block]
    assert scans, text
    assert any(re.search(r"PushedFilters: \[.*run_date.*\]", s) for s in scans)
    assert any("ReadSchema: struct<id:bigint,order_detail_week_id:bigint,run_date:date>" in s
               for s in scans)


def test_record_parse_has_no_shuffle(spark, sf001):
    files = P._discovered(spark, sf001, with_content=True)
    text = plan_text(RP.parse_files(files))
    assert "Exchange" not in text
    assert "PythonMapInArrow" in text or "MapInArrow" in text


def test_whole_stage_codegen_in_usage_rollup(spark, sf001):
    usage = U.inventory_usage(load_tables(spark, sf001), I.STANDARD_RUN_DATE, I.STANDARD_DAYS, 0)
    rollup = usage.groupBy("vehicle_id").count()
    rollup.collect()  # adaptive execution fixes codegen stages only once the plan has run
    text = plan_text(rollup)
    assert "isFinalPlan=true" in text
    assert "[codegen id" in text and "* HashAggregate" in text


def test_reconciliation_stays_on_the_jvm_and_filters_the_spot_scan(spark, sf001):
    from spotflow.operators import rollups as R
    tables = load_tables(spark, sf001)
    parts = U.usage_components(tables, I.STANDARD_RUN_DATE, I.STANDARD_DAYS)
    text = plan_text(R.usage_reconciliation(parts))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "MapInArrow"):
        assert bad not in text, bad
    scans = [block for block in text.split("\n\n") if "order_spot.parquet" in block]
    assert any(re.search(r"PushedFilters: \[.*run_date.*\]", s) for s in scans)
    assert "partial_sum" in text


def test_move_filters_reach_the_move_scan_before_deduplication(spark, sf001):
    usage = U.inventory_usage(load_tables(spark, sf001), I.STANDARD_RUN_DATE, I.STANDARD_DAYS, 0)
    text = plan_text(usage)
    scans = [block for block in text.split("\n\n") if "package_vehicle_move.parquet" in block]
    assert any(re.search(r"PushedFilters: \[.*is_inventory_processed.*\]", s) for s in scans)
    assert any(re.search(r"PushedFilters: \[.*target_week.*\]", s) for s in scans)


def test_booked_rows_are_not_shuffled_for_their_moves(spark, sf001):
    usage = U.inventory_usage(load_tables(spark, sf001), I.STANDARD_RUN_DATE, I.STANDARD_DAYS, 0)
    exchanges = [block for block in plan_text(usage).split("\n\n")
                 if re.match(r"\(\d+\) Exchange", block)]
    assert exchanges
    assert not any("base_multiplier#" in e and "order_spot_id#" in e for e in exchanges)


def test_restated_rows_are_not_shuffled_for_their_moves(spark, sf001):
    usage = usage_as_known(load_tables(spark, sf001), I.STANDARD_RUN_DATE, 52, 7, 6)
    exchanges = [block for block in plan_text(usage).split("\n\n")
                 if re.match(r"\(\d+\) Exchange", block)]
    assert exchanges
    assert not any("vehicle_id#" in e and "restated#" in e for e in exchanges)
    assert not any("base_multiplier#" in e and "order_spot_id#" in e for e in exchanges)


def test_distinct_sketches_are_sorted_not_all_held(spark, sf001):
    text = plan_text(SK.approx_distinct_spots_by_vehicle(spark, sf001))
    by_week = [block for block in text.split("\n\n")
               if "Aggregate" in block and re.search(r"Keys .*vehicle_id#\d+L, week_start_date#", block)
               and "order_spot_id" in block and "sketch" in block]
    assert by_week
    assert all(re.match(r"\(\d+\) ObjectHashAggregate", block) for block in by_week)


def test_copies_are_found_by_sorting_not_held_in_hash_tables(spark, sf001):
    usage = U.inventory_usage(load_tables(spark, sf001), I.STANDARD_RUN_DATE, I.STANDARD_DAYS, 0)
    text = plan_text(usage)
    assert "Window" in text
    assert not re.search(r"Keys +\[1\]: \[id#", text)


def test_spots_of_a_popular_week_or_package_are_not_held_to_be_sorted(spark, sf001):
    usage = U.inventory_usage(load_tables(spark, sf001), I.STANDARD_RUN_DATE, I.STANDARD_DAYS, 0)
    text = plan_text(usage)
    joins = [block for block in text.split("\n\n") if re.match(r"\(\d+\) \w+Join", block)]
    for key in ("order_detail_week_id", "package_id", "_lookup_week_id"):
        of_key = [j for j in joins if re.search(rf"Left keys \[1\]: \[{key}#", j)
                  and "LeftSemi" not in j]
        assert of_key, key
        assert all("ShuffledHashJoin" in join for join in of_key), of_key
    assert not re.search(r"ShuffledHashJoin \w+ BuildLeft", text)


def test_moves_are_shuffled_once_to_their_spots_and_copies_count_once(spark):
    # made-up moves: move 1 is stored twice, moves 2 and 3 are alike but for their ids
    there = (1, 51, 52, 61, 61, 71, 71, 4)
    rows = [there, there, (2, 51, None, 61, None, 71, None, 3), (3, 51, None, 61, None, 71, None, 3)]
    moves = spark.createDataFrame(rows, "id bigint, " + ", ".join(
        f"{side}_{name}_id bigint" for name in ("package_vehicle", "order_detail_week", "order_spot")
        for side in ("source", "target")) + ", spots int")
    by_spot = U.slots_by_spot(moves)
    assert plan_text(by_spot).count(") Exchange\n") == 1
    (spot, slots), = by_spot.collect()
    assert spot == 71
    assert sorted(tuple(slot) for slot in slots) == [
        (1, 51, 61, 4, 0), (1, 52, 61, 0, 4), (2, 51, 61, 3, 0), (3, 51, 61, 3, 0)]


def test_ledger_is_summed_apart_from_the_join_to_its_weeks(spark, sf001):
    text = plan_text(U.pending_ledger(load_tables(spark, sf001)))
    assert re.search(r"- HashAggregate \(\d+\)\n[ +-]*HashAggregate \(\d+\)\n[ +-]*Exchange", text)


def test_distinct_spots_of_a_booking_are_sorted_not_held_in_a_hash_table(spark):
    # made-up rows: spot 1 has two rows on vehicle 7, and one row has no spot
    rows = [(5, 7, 1, 2, 30), (5, 7, 1, 3, 30), (5, 7, 2, 1, 15), (5, 7, None, 1, 15),
            (5, 8, 1, 4, 30), (None, 7, 1, 1, 30)]
    usage = spark.createDataFrame(rows, "order_header_id bigint, vehicle_id bigint, "
                                  "order_spot_id bigint, spot_multiplier bigint, spot_length int")
    booked = R.usage_by_booking(usage)
    assert {tuple(r) for r in booked.collect()} == {
        (5, 7, 7, 180, 4, 2), (5, 8, 4, 120, 1, 1), (None, 7, 1, 30, 1, 1)}
    assert not re.search(r"Keys .*: \[.*order_spot_id#", plan_text(booked))
