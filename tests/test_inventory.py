"""The inventory procedure and its parts, checked against reference SQL."""

from __future__ import annotations

import pytest

from oracle_check import assert_same_rows, duck_connection
from spotflow import schemas
from spotflow.plans import inventory as P

CASES = [
    (P.booked_usage, P.BOOKED_USAGE_SQL),
    (P.moved_week_usage, P.MOVED_WEEK_USAGE_SQL),
    (P.move_ledger, P.MOVE_LEDGER_SQL),
    (P.inventory_usage, P.INVENTORY_USAGE_SQL),
    (P.inventory_usage_week_anchor, P.INVENTORY_USAGE_WEEK_ANCHOR_SQL),
    (P.spot_vehicle_candidates, P.SPOT_VEHICLE_CANDIDATES_SQL),
    (P.order_spot_facts, P.ORDER_SPOT_FACTS_SQL),
    (P.slot_move_totals, P.SLOT_MOVE_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    location = request.getfixturevalue(folder)
    n = assert_same_rows(query(spark, location), duck_connection(location), sql)
    assert n > 0


def test_usage_schema(spark, sf0001):
    df = P.inventory_usage(spark, sf0001)
    assert [(f.name, f.dataType) for f in df.schema] == \
        [(f.name, f.dataType) for f in schemas.USAGE]


@pytest.mark.parametrize("kwargs", [dict(run_date=None), dict(days=-1), dict(spots_moved=1),
                                    dict(spots_moved=None)])
def test_degenerate_arguments_give_no_rows(spark, sf0001, kwargs):
    df = P.inventory_usage(spark, sf0001, **kwargs)
    assert df.count() == 0
    assert df.columns == list(schemas.USAGE_COLUMNS)


def test_rerun_replaces_snapshot(spark, sf0001):
    first = P.inventory_usage(spark, sf0001).count()
    second = P.inventory_usage(spark, sf0001).count()
    assert first == second > 0
