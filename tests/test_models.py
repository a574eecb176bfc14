"""Model jobs meet their holdout acceptance bars; actuals come from reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import math

from oracle_check import duck_connection
from spotflow.plans import models as MP
from spotflow.plans.reports import USAGE_BY_VEHICLE_SQL


def test_forecast_beats_recent_mean_baseline(spark, sf001, fresh_output):
    weekly = duck_connection(sf001).execute(USAGE_BY_VEHICLE_SQL).fetchall()
    actual = {(v, w): s for v, w, s, _ in weekly}
    history = collections.defaultdict(list)
    for v, w, s, _ in sorted(weekly, key=lambda r: r[1]):
        if w < MP.FORECAST_START:
            history[v].append(s)
    eligible = {v for v, rows in history.items() if len(rows) >= MP.MIN_HISTORY_ROWS}
    rows = MP.forecast_vehicle_usage(spark, sf001).collect()
    targets = [MP.FORECAST_START + dt.timedelta(days=7 * k) for k in range(4)]
    assert {(r.vehicle_id, r.week_start_date) for r in rows} == {
        (v, w) for v in eligible for w in targets}
    assert all(math.isfinite(r.predicted_spots) and r.predicted_spots >= 0 for r in rows)
    mae = sum(abs(r.predicted_spots - actual.get((r.vehicle_id, r.week_start_date), 0))
              for r in rows) / len(rows)
    base = sum(abs(sum(history[r.vehicle_id][-4:]) / len(history[r.vehicle_id][-4:])
                   - actual.get((r.vehicle_id, r.week_start_date), 0)) for r in rows) / len(rows)
    assert mae <= 1.1 * base


def test_move_risk_model_ranks_and_calibrates(spark, sf001, fresh_output):
    con = duck_connection(sf001)
    labels = dict(con.execute("""
        SELECT s.id, max(CASE WHEN m.source_order_spot_id IS NULL THEN 0 ELSE 1 END)
        FROM order_spot s LEFT JOIN package_vehicle_move m ON m.source_order_spot_id = s.id
        GROUP BY s.id""").fetchall())
    train_rate = con.execute(f"""
        SELECT avg(CASE WHEN id IN (SELECT source_order_spot_id FROM package_vehicle_move)
                   THEN 1.0 ELSE 0.0 END)
        FROM (SELECT DISTINCT s.id, s.run_date FROM order_spot s
              JOIN order_detail_week w ON w.id = s.order_detail_week_id
              JOIN order_detail d ON d.id = w.order_detail_id
              JOIN order_header h ON h.id = d.order_header_id)
        WHERE run_date < DATE '{MP.RISK_SPLIT.isoformat()}'""").fetchall()[0][0]
    rows = MP.move_risk_model(spark, sf001).collect()
    assert len({r.order_spot_id for r in rows}) == len(rows) > 0
    scored = [(r.move_probability, labels[r.order_spot_id]) for r in rows]
    assert all(0.0 <= p <= 1.0 for p, _ in scored)
    positives = sorted(p for p, y in scored if y == 1)
    negatives = sorted(p for p, y in scored if y == 0)
    wins, j = 0.0, 0
    for p in positives:
        while j < len(negatives) and negatives[j] < p:
            j += 1
        ties = 0
        k = j
        while k < len(negatives) and negatives[k] == p:
            ties += 1
            k += 1
        wins += j + ties / 2
    auc = wins / (len(positives) * len(negatives))
    assert auc >= 0.58

    def log_loss(pairs):
        eps = 1e-15
        return -sum(y * math.log(min(max(p, eps), 1 - eps))
                    + (1 - y) * math.log(min(max(1 - p, eps), 1 - eps))
                    for p, y in pairs) / len(pairs)

    assert log_loss(scored) <= log_loss([(float(train_rate), y) for _, y in scored])
