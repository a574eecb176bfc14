"""Usage reports for schedulers and sales, over the standard inventory run.

Each function takes ``(spark, location)`` and reads the raw inventory tables
under ``location``; the usage rows are those of the inventory procedure for
the standard run (2026-01-05, 363 days, no spots-moved mode). The ``*_SQL``
constants state each report as plain SQL over the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotflow.functions.columns import in_horizon
from spotflow.operators import rollups as R
from spotflow.operators import usage as U
from spotflow.plans.inventory import (CANDIDATES_SQL, INVENTORY_USAGE_SQL, MOVE_LEDGER_SQL,
                                      MOVED_WEEK_USAGE_SQL, STANDARD_DAYS, STANDARD_RUN_DATE,
                                      snapshot_path)
from spotflow.sources.sinks import write_snapshot
from spotflow.sources.tables import InventoryTables, load_tables


def standard_usage(tables: InventoryTables) -> DataFrame:
    """Usage rows of the standard run."""
    return U.inventory_usage(tables, STANDARD_RUN_DATE, STANDARD_DAYS, 0)


def _weekly(spark: SparkSession, location: str) -> DataFrame:
    return R.usage_by_vehicle(standard_usage(load_tables(spark, location)))


def usage_by_vehicle(spark: SparkSession, location: str, run_date: dt.date = STANDARD_RUN_DATE,
                     days: int = STANDARD_DAYS) -> DataFrame:
    """Weekly spots and spot seconds per vehicle, stored as a table per run date and days."""
    usage = U.inventory_usage(load_tables(spark, location), run_date, days, 0)
    return write_snapshot(R.usage_by_vehicle(usage),
                          snapshot_path(spark, "usage_by_vehicle", location, run_date, days))


def usage_by_booking(spark: SparkSession, location: str) -> DataFrame:
    """Spots each booking takes on each vehicle over the horizon, net of moves."""
    return R.usage_by_booking(standard_usage(load_tables(spark, location)))


def usage_by_vehicle_day(spark: SparkSession, location: str) -> DataFrame:
    """Spots per vehicle per run date, from booked rows after the ledger adjustment.

    Booked rows only come from spots whose run date lies in the horizon, so the
    run-date lookup reads just those spots (the filter reaches the scan) rather
    than shuffling the whole spot table.
    """
    tables = load_tables(spark, location)
    spots = tables.order_spot.where(
        in_horizon(F.col("run_date"), STANDARD_RUN_DATE, STANDARD_DAYS))
    return R.usage_by_vehicle_day(standard_usage(tables), spots)


def usage_by_spot_type(spark: SparkSession, location: str) -> DataFrame:
    """Weekly spots per vehicle split by reported spot type: the avails view."""
    return R.usage_by_spot_type(standard_usage(load_tables(spark, location)))


def usage_by_company_type(spark: SparkSession, location: str) -> DataFrame:
    """Weekly usage per company type and scheduler type."""
    return R.usage_by_company_type(standard_usage(load_tables(spark, location)))


def usage_by_daypart(spark: SparkSession, location: str) -> DataFrame:
    """Spots per vehicle by the hour its time band starts."""
    return R.usage_by_daypart(standard_usage(load_tables(spark, location)))


def usage_by_vehicle_daypart_week(spark: SparkSession, location: str) -> DataFrame:
    """Weekly spots per vehicle and start hour: the grid schedulers plan avails on."""
    return R.usage_by_daypart_week(standard_usage(load_tables(spark, location)))


def usage_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Each vehicle week's spots broken into booked base, moves, moved weeks and undone moves."""
    components = U.usage_components(load_tables(spark, location), STANDARD_RUN_DATE, STANDARD_DAYS)
    return R.usage_reconciliation(components)


def negative_usage_rows(spark: SparkSession, location: str) -> DataFrame:
    """Usage rows whose net multiplier went below zero: an exception report."""
    return R.negative_usage_rows(standard_usage(load_tables(spark, location)))


def top_vehicles_by_week(spark: SparkSession, location: str) -> DataFrame:
    """The ten vehicles with the most spots in each week."""
    return R.top_vehicles_by_week(_weekly(spark, location))


def rolling_vehicle_usage(spark: SparkSession, location: str) -> DataFrame:
    """Four-week rolling spots per vehicle."""
    return R.rolling_vehicle_usage(_weekly(spark, location))


def week_over_week_change(spark: SparkSession, location: str) -> DataFrame:
    """Change in each vehicle's weekly spots against the week seven days earlier."""
    return R.week_over_week_change(_weekly(spark, location))


def vehicle_usage_share(spark: SparkSession, location: str) -> DataFrame:
    """Each vehicle's share of all spots used per week."""
    return R.vehicle_usage_share(_weekly(spark, location))


def usage_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Vehicle weeks far (over three deviations) from the vehicle's usual level."""
    return R.usage_anomalies(_weekly(spark, location))


# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

_USAGE = f"usage AS ({INVENTORY_USAGE_SQL})"
_WEEKLY = f"""{_USAGE},
weekly AS (SELECT vehicle_id, week_start_date, CAST(sum(spot_multiplier) AS BIGINT) AS spots,
                  CAST(sum(spot_multiplier * spot_length) AS BIGINT) AS spot_seconds
           FROM usage GROUP BY vehicle_id, week_start_date)"""

USAGE_BY_VEHICLE_SQL = f"WITH {_WEEKLY} SELECT * FROM weekly"

USAGE_BY_BOOKING_SQL = f"""WITH {_USAGE}
SELECT order_header_id, vehicle_id, CAST(sum(spot_multiplier) AS BIGINT) AS spots,
       CAST(sum(spot_multiplier * spot_length) AS BIGINT) AS spot_seconds,
       count(*) AS usage_rows, count(DISTINCT order_spot_id) AS distinct_spots
FROM usage GROUP BY order_header_id, vehicle_id"""

USAGE_BY_VEHICLE_DAY_SQL = f"""WITH {_USAGE}
SELECT u.vehicle_id, s.run_date, CAST(sum(u.spot_multiplier) AS BIGINT) AS spots,
       CAST(sum(u.spot_multiplier * u.spot_length) AS BIGINT) AS spot_seconds
FROM usage u JOIN (SELECT DISTINCT id, run_date FROM order_spot) s ON s.id = u.order_spot_id
WHERE u.order_detail_week_id IS NOT NULL
GROUP BY u.vehicle_id, s.run_date"""

USAGE_BY_SPOT_TYPE_SQL = f"""WITH {_USAGE}
SELECT vehicle_id, week_start_date, spot_type_id, CAST(sum(spot_multiplier) AS BIGINT) AS spots,
       count(*) AS usage_rows
FROM usage GROUP BY vehicle_id, week_start_date, spot_type_id"""

USAGE_BY_COMPANY_TYPE_SQL = f"""WITH {_USAGE}
SELECT company_type_id, scheduler_type_id, week_start_date,
       CAST(sum(spot_multiplier) AS BIGINT) AS spots,
       CAST(sum(spot_multiplier * spot_length) AS BIGINT) AS spot_seconds,
       count(DISTINCT order_header_id) AS orders
FROM usage GROUP BY company_type_id, scheduler_type_id, week_start_date"""

USAGE_BY_DAYPART_SQL = f"""WITH {_USAGE}
SELECT vehicle_id, CAST(start_time // 3600 AS INTEGER) AS start_hour,
       CAST(sum(spot_multiplier) AS BIGINT) AS spots,
       count(*) FILTER (WHERE end_time < start_time) AS bands_crossing_midnight
FROM usage GROUP BY vehicle_id, start_time // 3600"""

USAGE_BY_VEHICLE_DAYPART_WEEK_SQL = f"""WITH {_USAGE}
SELECT vehicle_id, week_start_date, CAST(start_time // 3600 AS INTEGER) AS start_hour,
       CAST(sum(spot_multiplier) AS BIGINT) AS spots,
       CAST(sum(spot_multiplier * spot_length) AS BIGINT) AS spot_seconds
FROM usage GROUP BY vehicle_id, week_start_date, start_time // 3600"""

NEGATIVE_USAGE_ROWS_SQL = f"""WITH {_USAGE}
SELECT order_spot_id, package_vehicle_id, order_detail_week_id, vehicle_id, week_start_date,
       spot_multiplier
FROM usage WHERE spot_multiplier < 0"""

TOP_VEHICLES_BY_WEEK_SQL = f"""WITH {_WEEKLY}
SELECT week_start_date, CAST(rank AS INTEGER) AS rank, vehicle_id, spots FROM (
  SELECT week_start_date, vehicle_id, spots,
         (SELECT count(*) FROM weekly o WHERE o.week_start_date = w.week_start_date
            AND (o.spots > w.spots OR (o.spots = w.spots AND o.vehicle_id < w.vehicle_id))) + 1
           AS rank
  FROM weekly w) WHERE rank <= 10"""

ROLLING_VEHICLE_USAGE_SQL = f"""WITH {_WEEKLY}
SELECT w.vehicle_id, w.week_start_date, w.spots,
       (SELECT CAST(sum(o.spots) AS BIGINT) FROM weekly o WHERE o.vehicle_id = w.vehicle_id
          AND o.week_start_date BETWEEN w.week_start_date - 21 AND w.week_start_date) AS spots_4w,
       (SELECT CAST(count(*) AS INTEGER) FROM weekly o WHERE o.vehicle_id = w.vehicle_id
          AND o.week_start_date BETWEEN w.week_start_date - 21 AND w.week_start_date) AS weeks_4w
FROM weekly w"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""WITH {_WEEKLY}
SELECT w.vehicle_id, w.week_start_date, w.spots, p.spots AS previous_spots,
       w.spots - p.spots AS change
FROM weekly w LEFT JOIN weekly p
  ON p.vehicle_id = w.vehicle_id AND p.week_start_date = w.week_start_date - 7"""

VEHICLE_USAGE_SHARE_SQL = f"""WITH {_WEEKLY},
totals AS (SELECT week_start_date, CAST(sum(spots) AS BIGINT) AS week_spots FROM weekly
           GROUP BY week_start_date)
SELECT w.vehicle_id, w.week_start_date, w.spots, t.week_spots,
       CASE WHEN t.week_spots = 0 THEN NULL ELSE w.spots / t.week_spots END AS share
FROM weekly w JOIN totals t USING (week_start_date)"""

USAGE_ANOMALIES_SQL = f"""WITH {_WEEKLY},
stats AS (SELECT vehicle_id, count(*) AS n, avg(spots) AS mean, stddev_pop(spots) AS sd
          FROM weekly GROUP BY vehicle_id)
SELECT w.vehicle_id, w.week_start_date, w.spots, s.mean, s.sd AS stddev,
       (w.spots - s.mean) / s.sd AS z
FROM weekly w JOIN stats s USING (vehicle_id)
WHERE s.n >= 8 AND s.sd > 0 AND abs(w.spots - s.mean) > 3 * s.sd"""

USAGE_RECONCILIATION_SQL = f"""
WITH mv AS (SELECT DISTINCT * FROM package_vehicle_move),
cand AS ({CANDIDATES_SQL}),
ledger AS ({MOVE_LEDGER_SQL}),
booked AS (
  SELECT c.*,
         CAST(coalesce((SELECT sum(m.spots) FROM mv m
                        WHERE m.source_package_vehicle_id = c.package_vehicle_id
                          AND m.source_order_detail_week_id = c.order_detail_week_id
                          AND m.source_order_spot_id = c.order_spot_id), 0) AS BIGINT) AS out_spots,
         CAST(coalesce((SELECT sum(m.spots) FROM mv m
                        WHERE m.target_package_vehicle_id = c.package_vehicle_id
                          AND m.target_order_detail_week_id = c.order_detail_week_id
                          AND m.target_order_spot_id = c.order_spot_id), 0) AS BIGINT) AS in_spots
  FROM cand c
  WHERE c.run_date BETWEEN DATE '{STANDARD_RUN_DATE.isoformat()}'
                       AND DATE '{STANDARD_RUN_DATE.isoformat()}' + {STANDARD_DAYS}),
parts AS (
  SELECT 'booked' AS kind, package_vehicle_id, order_spot_id, start_date, vehicle_id,
         week_start_date, CAST(base_multiplier AS BIGINT) AS base, out_spots, in_spots,
         CAST(0 AS BIGINT) AS week_spots,
         CAST(base_multiplier AS BIGINT) - out_spots + in_spots AS before_ledger
  FROM booked
  UNION ALL
  SELECT 'moved_week', package_vehicle_id, order_spot_id, start_date, vehicle_id,
         week_start_date, 0, 0, 0, spot_multiplier, spot_multiplier
  FROM ({MOVED_WEEK_USAGE_SQL})),
matched AS (
  SELECT p.*,
         CAST(coalesce((SELECT sum(l.spots) FROM ledger l
                        WHERE l.package_vehicle_id = p.package_vehicle_id
                          AND l.order_spot_id = p.order_spot_id
                          AND p.start_date BETWEEN l.week_start AND l.week_start + 6), 0)
              AS BIGINT) AS undone
  FROM parts p)
SELECT vehicle_id, week_start_date,
       count(*) FILTER (WHERE kind = 'booked') AS booked_rows,
       count(*) FILTER (WHERE kind = 'moved_week') AS moved_week_rows,
       count(*) FILTER (WHERE before_ledger IS NULL) AS unknown_rows,
       CAST(sum(base) FILTER (WHERE before_ledger IS NOT NULL) AS BIGINT) AS base_spots,
       CAST(sum(out_spots) FILTER (WHERE before_ledger IS NOT NULL) AS BIGINT) AS moved_out_spots,
       CAST(sum(in_spots) FILTER (WHERE before_ledger IS NOT NULL) AS BIGINT) AS moved_in_spots,
       CAST(sum(week_spots) FILTER (WHERE before_ledger IS NOT NULL) AS BIGINT) AS moved_week_spots,
       CAST(sum(undone) FILTER (WHERE before_ledger IS NOT NULL) AS BIGINT) AS undone_spots,
       CAST(sum(before_ledger - undone) AS BIGINT) AS spots
FROM matched
GROUP BY vehicle_id, week_start_date
"""

