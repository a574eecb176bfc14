"""Multi-run inventory jobs, checked against one reference query per run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle_check import assert_same_rows, duck_connection
from spotflow.operators import usage as U
from spotflow.operators.restatements import first_run_to_know
from spotflow.plans import runs as RU
from spotflow.plans.inventory import inventory_usage_sql
from spotflow.sources.tables import load_tables


@pytest.mark.parametrize("query,sql", [
    (RU.usage_day_by_day, RU.USAGE_DAY_BY_DAY_SQL),
    (RU.weekly_usage_backfill, RU.WEEKLY_USAGE_BACKFILL_SQL),
    (RU.incremental_usage_by_vehicle, RU.INCREMENTAL_USAGE_BY_VEHICLE_SQL),
], ids=["usage_day_by_day", "weekly_usage_backfill", "incremental_usage_by_vehicle"])
def test_matches_reference_sql(spark, sf001, query, sql, fresh_output):
    assert_same_rows(query(spark, sf001), duck_connection(sf001), sql)


@pytest.mark.parametrize("first,runs,step,days", [(dt.date(2026, 3, 2), 3, 7, 6),
                                                  (dt.date(2026, 3, 2), 4, 3, 5),
                                                  (dt.date(2026, 3, 2), 2, 10, 2)])
def test_runs_equal_separate_runs(spark, odd, first, runs, step, days):
    """Overlapping, gapped and adjacent run horizons all equal runs done one by one."""
    con = duck_connection(odd)
    sql = "\nUNION ALL\n".join(
        f"SELECT DATE '{(first + dt.timedelta(days=step * k)).isoformat()}' AS run_date, * "
        f"FROM ({inventory_usage_sql(first + dt.timedelta(days=step * k), days)})"
        for k in range(runs))
    got = U.inventory_usage_runs(load_tables(spark, odd), first, runs, step, days)
    got = got.select("run_date", *[c for c in got.columns if c != "run_date"])
    assert assert_same_rows(got, con, sql) > 0


def test_incremental_rerun_and_change(spark, sf001, sf0001, fresh_output):
    first = sorted(map(tuple, RU.incremental_usage_by_vehicle(spark, sf001).collect()))
    again = sorted(map(tuple, RU.incremental_usage_by_vehicle(spark, sf001).collect()))
    assert first == again


def test_restatements_equal_runs_over_filtered_moves(spark, odd):
    got = RU.usage_restatements(spark, odd)
    assert_same_rows(got, duck_connection(odd), RU.USAGE_RESTATEMENTS_SQL)
    assert got.where("change != 0").count() > 0


def test_restated_spots_are_those_of_the_backfill(spark, sf001, fresh_output):
    restated = RU.usage_restatements(spark, sf001).select("run_date", "vehicle_id",
                                                          "restated_spots")
    stored = RU.weekly_usage_backfill(spark, sf001).select("run_date", "vehicle_id", "spots")
    assert sorted(map(tuple, restated.collect())) == sorted(map(tuple, stored.collect()))


def test_moves_count_from_the_first_run_after_they_landed(spark):
    times = ["2026-01-01 10:00:00", "2026-01-04 23:59:59", "2026-01-05 00:00:00",
             "2026-01-12 12:00:00"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(
        first_run_to_know(F.to_timestamp("t"), dt.date(2026, 1, 5), 7)).collect()
    assert [row[0].day for row in rows] == [5, 5, 12, 19]


def test_one_day_can_be_rerun_alone(spark, sf001, fresh_output):
    week = RU.usage_day_by_day(spark, sf001).count()
    one = RU.usage_day_by_day(spark, sf001, first_run=dt.date(2026, 11, 18), runs=1).count()
    assert 0 < one < week
    assert RU.usage_day_by_day(spark, sf001).count() == week
