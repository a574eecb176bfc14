"""Connected components, approximate reports and heavy hitters."""

from __future__ import annotations

import collections

import pytest

from oracle_check import assert_same_rows, duck_connection
from spotflow.operators.graphs import connected_components
from spotflow.plans import graphs as G
from spotflow.plans import sketches as SK
from spotflow.plans.inventory import INVENTORY_USAGE_SQL


@pytest.mark.parametrize("query,sql", [
    (G.slot_move_components, G.SLOT_MOVE_COMPONENTS_SQL),
    (G.package_vehicle_components, G.PACKAGE_VEHICLE_COMPONENTS_SQL),
    (SK.heavy_moved_package_vehicles, SK.HEAVY_MOVED_PACKAGE_VEHICLES_SQL),
], ids=["slot_move_components", "package_vehicle_components", "heavy_moved_package_vehicles"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    location = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, location), duck_connection(location), sql) > 0


def test_long_chain_and_self_link(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 100), (7, 3)]
    edges = spark.createDataFrame(chain, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100}


def test_approximate_reports_within_bounds(spark, sf001):
    con = duck_connection(sf001)
    exact = {(v, w): n for v, w, n in con.execute(
        f"SELECT vehicle_id, week_start_date, count(DISTINCT order_spot_id) "
        f"FROM ({INVENTORY_USAGE_SQL}) GROUP BY ALL").fetchall()}
    got = {(r.vehicle_id, r.week_start_date): r.spots_estimate
           for r in SK.approx_distinct_spots_by_vehicle(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n

    values = collections.defaultdict(list)
    for v, m in con.execute(f"SELECT vehicle_id, spot_multiplier FROM ({INVENTORY_USAGE_SQL})"
                            ).fetchall():
        values[v].append(m)
    rows = {r.vehicle_id: r for r in SK.approx_multiplier_quantiles(spark, sf001).collect()}
    assert rows.keys() == values.keys()
    for v, xs in values.items():
        n = len(xs)
        assert rows[v].rows == n
        for q, got_value in ((0.5, rows[v].p50), (0.95, rows[v].p95)):
            assert got_value in xs
            assert sum(x < got_value for x in xs) <= (q + 0.01) * n
            assert sum(x <= got_value for x in xs) >= (q - 0.01) * n
