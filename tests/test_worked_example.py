"""A small made-up booking whose usage, ledger and weekly totals were worked out by hand."""

import datetime as dt

import pytest

from spotflow import schemas
from spotflow.operators import moves as mv
from spotflow.operators import rollups as R
from spotflow.operators import usage as U
from spotflow.sources.tables import InventoryTables


def _day(text):
    return dt.date.fromisoformat(f"2024-{text}") if text else None


FAR = dt.date(2050, 1, 1)
MONDAY = {day: day == "monday" for day in schemas.WEEKDAYS}
TABLES = {
    "order_header": [dict(id=i, company_type_id=1, scheduler_type_id=1, order_status_id=status,
                          is_flex=flex) for i, status, flex in
                     [(1, 1, False), (2, 3, False), (3, 2, True)]],
    "order_detail": [dict(id=i, order_header_id=h, package_id=p, length=30, non_spot="N")
                     for i, h, p in [(10, 1, 100), (11, 1, 101), (20, 2, 100), (30, 3, 100)]],
    "order_detail_week": [dict(id=i, order_detail_id=d, start_date=_day(s),
                               end_date=_day(s) + dt.timedelta(days=6)) for i, d, s in
                          [(1000, 10, "01-01"), (1001, 10, "01-08"), (1002, 10, "01-15"),
                           (1100, 11, "01-01"), (2000, 20, "01-01"), (3000, 30, "01-01")]],
    "order_spot": [dict(id=i, order_detail_week_id=w, run_date=_day(d)) for i, w, d in
                   [(1, 1000, "01-01"), (2, 1001, "01-14"), (3, 1002, "01-15"),
                    (4, 1100, "01-02"), (5, 2000, "01-02"), (6, 3000, "01-02")]],
    "ad_package": [dict(id=100, package_type_id=1), dict(id=101, package_type_id=6)],
    "package_vehicle": [dict(id=i, package_id=p, start_time=6 * 3_600_000_000,
                             end_time=10 * 3_600_000_000, start_date=_day("01-01"),
                             end_date=_day(e), spot_multiplier=m, vehicle_id=v, spot_type_id=t,
                             **MONDAY) for i, p, e, m, v, t in
                        [(500, 100, None, 5, 7, 1), (501, 100, "03-31", 2, 8, 2),
                         (502, 100, None, 1, 99, 2), (510, 101, None, 1, 7, 2)]],
    "vehicle": [dict(id=7), dict(id=8)],
    "spot_type": [dict(id=1, include_in_avails_report=True),
                  dict(id=2, include_in_avails_report=False)],
    "package_vehicle_move": [
        dict(id=i, source_package_vehicle_id=s[0], source_order_detail_week_id=s[1],
             source_order_spot_id=s[2], target_package_vehicle_id=t[0],
             target_order_detail_week_id=t[1], target_order_spot_id=t[2], target_week=_day(w),
             spots=n, is_inventory_processed=done, moved_at=dt.datetime(2024, 1, 1),
             loaded_at=dt.datetime(2024, 1, 1))
        for i, s, t, w, n, done in [
            (1, (500, 1000, 1), (501, 1000, 1), None, 2, False),
            (2, (500, 1000, 1), (501, 1000, 1), None, 1, False),
            (3, (500, 1001, 2), (501, 1001, 2), None, 1, False),
            (4, (501, 1001, 2), (None, None, None), "01-01", 1, True),
            (5, (501, 1001, 2), (None, None, None), "01-01", 1, True),
            (6, (500, 1002, 3), (None, None, None), "01-08", 4, False)]],
}


@pytest.fixture(scope="module")
def tables(spark):
    return InventoryTables(**{
        name: spark.createDataFrame(
            [tuple(row[f.name] for f in schemas.ALL_TABLES[name]) for row in TABLES[name]],
            schemas.ALL_TABLES[name]) for name in schemas.INVENTORY_TABLES})


def _usage(rows):
    return sorted((r.order_spot_id, r.package_vehicle_id, r.order_detail_week_id or 0,
                   r.week_start_date, r.start_date, r.end_date, r.spot_type_id,
                   r.spot_multiplier) for r in rows.collect())


@pytest.mark.parametrize("anchor,multipliers", [
    (None, (2, 5, 1, 4, 1, 4)), ("start_date", (5, 2, 1, 4, 1, 4)),
    ("week_start_date", (5, 2, 1, 5, 0, 4))])
def test_usage(tables, anchor, multipliers):
    """Before the ledger adjustment (no anchor) and after it, matched on either date."""
    first, second = _day("01-01"), _day("01-08")
    spot1a, spot1b, moved, spot2a, spot2b, late = multipliers
    want = sorted([
        (1, 500, 1000, first, first, FAR, None, spot1a),
        (1, 501, 1000, first, first, _day("03-31"), 2, spot1b),
        (2, 500, 1001, second, first, FAR, None, spot2a),
        (2, 501, 1001, second, first, _day("03-31"), 2, spot2b),
        (2, 501, 0, first, first, _day("01-07"), 2, moved),
        (3, 500, 0, second, second, _day("01-14"), None, late)])
    rows = (U.usage_rows(tables, first, 13) if anchor is None
            else U.inventory_usage(tables, first, 13, 0, anchor))
    assert _usage(rows) == want


def test_ledger_balances(tables):
    rows = mv.ledger_from_table(tables.package_vehicle_move, tables.order_detail_week).collect()
    got = sorted((r.package_vehicle_id or 0, r.order_detail_week_id or 0, r.order_spot_id or 0,
                  r.week_start, r.spots) for r in rows)
    first, second, third = map(_day, ("01-01", "01-08", "01-15"))
    assert got == sorted([
        (500, 1000, 1, first, -2), (501, 1000, 1, first, 2), (500, 1000, 1, first, -1),
        (501, 1000, 1, first, 1), (500, 1001, 2, second, -1), (501, 1001, 2, second, 1),
        (500, 1002, 3, third, -4), (0, 0, 0, second, 4)])


def test_weekly_totals_and_empty_runs(tables):
    first, second = _day("01-01"), _day("01-08")
    totals = R.usage_by_vehicle(U.inventory_usage(tables, first, 13, 0)).collect()
    assert sorted(map(tuple, totals)) == [(7, first, 5, 150), (7, second, 8, 240),
                                          (8, first, 3, 90), (8, second, 1, 30)]
    assert U.inventory_usage(tables, first, 0, 0).count() == 3
    for run_date, days, moved in ((None, 13, 0), (first, -1, 0), (first, 13, 1)):
        assert U.inventory_usage(tables, run_date, days, moved).count() == 0
