"""Stored results after reruns, stops and changes of source."""

import datetime as dt

import pytest

from spotflow.functions.columns import utc_day
from spotflow.operators import usage as U
from spotflow.operators.graphs import connected_components
from spotflow.plans import inventory, records, runs
from spotflow.session import table_path
from spotflow.sources import sinks


def test_a_run_without_rows_replaces_an_earlier_one(spark, fresh_output):
    path = table_path(spark, "runs")
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    schema = "run_date date, vehicle_id long"
    empty = spark.createDataFrame([], schema)
    assert runs.write_run_partitions(empty, path, days[:1]).collect() == []
    rows = spark.createDataFrame([(d, 1) for d in days], schema)
    assert runs.write_run_partitions(rows, path, days).count() == 3
    fewer = spark.createDataFrame([(days[1], 5)], schema)
    got = runs.write_run_partitions(fewer, path, days[:2]).collect()
    assert [tuple(r) for r in got] == [(days[1], 5)]
    assert [tuple(r) for r in runs.write_run_partitions(empty, path, []).collect()] == []
    left = spark.read.parquet(path).where("NOT is_mark").select("run_date", "vehicle_id").collect()
    assert sorted(map(tuple, left)) == [(days[1], 5), (days[2], 1)]


def test_sources_keep_their_own_results(spark, sf0001, sf001, fresh_output):
    small = inventory.order_spot_facts(spark, sf0001)
    patients = records.upsert_emr_records(spark, sf0001)
    before = small.count(), patients.count()
    inventory.order_spot_facts(spark, sf001)
    records.upsert_emr_records(spark, sf001)
    assert (small.count(), patients.count()) == before
    assert records.upsert_emr_records(spark, sf0001).count() == before[1]


def test_a_stopped_write_leaves_the_last_version(spark, fresh_output):
    path = table_path(spark, "versions")
    assert sinks.current_version(spark, path) is None
    for version in (1, 2):
        sinks.write_version(spark.range(version), path, version)
    spark.range(99).write.parquet(f"{path}/version=3")  # a write that stopped before its mark
    assert sinks.current_version(spark, path) == 2
    assert sinks.read_current(spark, path, spark.range(1).schema).count() == 2


def test_incremental_usage_updates_inserts_and_deletes(spark, sf0001, fresh_output, monkeypatch):
    schema = "vehicle_id long, week_start_date date, spots long, spot_seconds long"
    week = dt.date(2026, 1, 5)
    states = [[(1, week, 3, 30), (2, week, 4, 40)], [(1, week, 5, 50), (3, week, 6, 60)]]
    monkeypatch.setattr(U, "inventory_usage", lambda *args: None)
    for rows in states:
        monkeypatch.setattr(runs.R, "usage_by_vehicle",
                            lambda _, rows=rows: spark.createDataFrame(rows, schema))
        got = runs.incremental_usage_by_vehicle(spark, sf0001).collect()
        assert sorted(map(tuple, got)) == rows


def test_long_chains_need_few_rounds(spark, monkeypatch):
    """A chain of a thousand nodes whose smallest id comes last."""
    edges = spark.createDataFrame([(i, i + 1) for i in range(2, 1000)] + [(1000, 1)],
                                  "src long, dst long").coalesce(1)
    kind, count = type(edges), []
    real = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, *a: count.append(1) or real(df, *a))
    got = connected_components(edges).collect()
    assert {r.component for r in got} == {1} and len(got) == 1000
    assert len(count) <= 22


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_days_are_utc_in_any_session(spark, zone):
    rows = spark.createDataFrame([(1_767_225_599_999_999,), (1_767_225_600_000_000,), (-1,)],
                                 "micros long").selectExpr("timestamp_micros(micros) AS at")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [r.day for r in rows.select(utc_day("at").alias("day")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.date(2025, 12, 31), dt.date(2026, 1, 1), dt.date(1969, 12, 31)]
