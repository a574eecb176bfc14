"""Usage reports, checked against reference SQL over the same tables."""

from __future__ import annotations

import pytest

from oracle_check import assert_same_rows, duck_connection
from spotflow.plans import reports as P

CASES = [
    (P.usage_by_vehicle, P.USAGE_BY_VEHICLE_SQL),
    (P.usage_by_booking, P.USAGE_BY_BOOKING_SQL),
    (P.usage_by_vehicle_day, P.USAGE_BY_VEHICLE_DAY_SQL),
    (P.usage_by_spot_type, P.USAGE_BY_SPOT_TYPE_SQL),
    (P.usage_by_company_type, P.USAGE_BY_COMPANY_TYPE_SQL),
    (P.usage_by_daypart, P.USAGE_BY_DAYPART_SQL),
    (P.usage_by_vehicle_daypart_week, P.USAGE_BY_VEHICLE_DAYPART_WEEK_SQL),
    (P.usage_reconciliation, P.USAGE_RECONCILIATION_SQL),
    (P.negative_usage_rows, P.NEGATIVE_USAGE_ROWS_SQL),
    (P.top_vehicles_by_week, P.TOP_VEHICLES_BY_WEEK_SQL),
    (P.rolling_vehicle_usage, P.ROLLING_VEHICLE_USAGE_SQL),
    (P.week_over_week_change, P.WEEK_OVER_WEEK_CHANGE_SQL),
    (P.vehicle_usage_share, P.VEHICLE_USAGE_SHARE_SQL),
    (P.usage_anomalies, P.USAGE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    location = request.getfixturevalue(folder)
    assert_same_rows(query(spark, location), duck_connection(location), sql)


def test_usage_by_vehicle_on_odd_rows(spark, odd):
    n = assert_same_rows(P.usage_by_vehicle(spark, odd), duck_connection(odd),
                         P.USAGE_BY_VEHICLE_SQL)
    assert n > 0


def test_top_vehicles_rank_has_no_gaps(spark, sf001):
    rows = P.top_vehicles_by_week(spark, sf001).collect()
    by_week: dict = {}
    for r in rows:
        by_week.setdefault(r.week_start_date, []).append(r.rank)
    for ranks in by_week.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_reconciliation_adds_up_to_weekly_usage(spark, odd):
    rows = P.usage_reconciliation(spark, odd).collect()
    weekly = {(r.vehicle_id, r.week_start_date): r.spots
              for r in P.usage_by_vehicle(spark, odd).collect()}
    assert rows and len(rows) == len(weekly)
    for r in rows:
        parts = (r.base_spots or 0) - (r.moved_out_spots or 0) + (r.moved_in_spots or 0) \
            + (r.moved_week_spots or 0) - (r.undone_spots or 0)
        assert r.spots == weekly[(r.vehicle_id, r.week_start_date)]
        assert (r.spots or 0) == parts

