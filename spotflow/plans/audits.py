"""Table audits and the curated staging job, as runnable queries over stored tables.

Each public function takes ``(spark, location)``; ``location`` holds the
inventory tables as ``<name>.parquet``. ``*_SQL`` constants state the same
results as plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotflow import schemas
from spotflow.operators import audits as A
from spotflow.operators import usage as U
from spotflow.plans.inventory import BOOKED_USAGE_SQL, STANDARD_DAYS, STANDARD_RUN_DATE
from spotflow.session import checkpoint_root, source_key, table_path
from spotflow.sources.sinks import write_snapshot
from spotflow.sources.tables import load_tables, read_table


def null_violations(spark: SparkSession, location: str) -> DataFrame:
    """Every cell breaking a NOT NULL rule or the one-character rule."""
    return A.null_violations(load_tables(spark, location))


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Key values that occur on more than one row of any inventory table."""
    return A.duplicate_keys(load_tables(spark, location))


def orphan_references(spark: SparkSession, location: str) -> DataFrame:
    """References that point to no row, counted per link between tables."""
    return A.orphan_references(load_tables(spark, location))


def week_calendar_violations(spark: SparkSession, location: str) -> DataFrame:
    """Order-detail weeks that are not exactly seven days long."""
    return A.week_calendar_violations(read_table(spark, location, "order_detail_week"))


def spot_outside_week(spark: SparkSession, location: str) -> DataFrame:
    """Spots whose run date falls outside their order week, such as make-goods."""
    return A.spot_outside_week(load_tables(spark, location))


def weekday_mismatch_spots(spark: SparkSession, location: str) -> DataFrame:
    """Booked rows whose spot runs on a weekday the package vehicle is not flagged for."""
    tables = load_tables(spark, location)
    booked = U.booked_usage(tables, STANDARD_RUN_DATE, STANDARD_DAYS, keep_run_date=True)
    return A.weekday_mismatch(booked)


def validity_mismatch_spots(spark: SparkSession, location: str) -> DataFrame:
    """Booked rows whose spot runs outside the package vehicle's validity dates."""
    tables = load_tables(spark, location)
    booked = U.booked_usage(tables, STANDARD_RUN_DATE, STANDARD_DAYS, keep_run_date=True)
    return A.validity_mismatch(booked)


def stage_inventory_tables(spark: SparkSession, location: str) -> DataFrame:
    """Load the nine raw tables into typed curated tables and quarantine rule breakers.

    Each table is read with its explicit schema, repeated rows are merged, and
    a distinct row is quarantined (with its reasons) when it breaks a NOT NULL
    or one-character rule or shares its id with a different row. Curated and
    quarantine tables are replaced on every run. Returns per-table counts of
    rows read, distinct rows, rejected rows and written rows.
    """
    checkpoint_root(spark)
    root = table_path(spark, "curated", source_key(location))
    stats = []
    for name in schemas.INVENTORY_TABLES:
        flagged = A.flag_rejects(name, read_table(spark, location, name)).checkpoint()
        rejected = F.size("reasons") > 0
        write_snapshot(flagged.where(~rejected).drop("reasons", "copies"), f"{root}/{name}")
        write_snapshot(flagged.where(rejected).drop("copies"), f"{root}/_quarantine/{name}")
        stats.append(flagged.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_read"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count(F.when(rejected, 1)).alias("rows_rejected"),
            F.count(F.when(~rejected, 1)).alias("rows_written")))
    out = stats[0]
    for part in stats[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

def _null_violations_sql() -> str:
    parts = []
    for table in schemas.INVENTORY_TABLES:
        for column in A.not_null_columns(table):
            parts.append(f"SELECT '{table}' AS table_name, id AS row_id, '{column}' AS column_name,"
                         f" 'not_null' AS rule FROM {table} WHERE {column} IS NULL")
        for column in schemas.ONE_CHARACTER_COLUMNS.get(table, ()):
            parts.append(f"SELECT '{table}', id, '{column}', 'width' FROM {table} "
                         f"WHERE {column} IS NOT NULL AND length({column}) <> 1")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _duplicate_keys_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, id, count(*) AS rows, "
             f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t} d WHERE d.id IS NOT DISTINCT FROM"
             f" k.id)) AS distinct_rows FROM {t} k GROUP BY id HAVING count(*) >= 2"
             for t in schemas.INVENTORY_TABLES]
    return "\nUNION ALL\n".join(parts)


def _orphan_references_sql() -> str:
    parts = []
    for child, column, parent in A.LINKS:
        parts.append(
            f"SELECT '{child}.{column}' AS link, count(*) AS checked_rows, "
            f"count(*) FILTER (WHERE p.id IS NULL) AS orphan_rows, "
            f"count(DISTINCT c.{column}) FILTER (WHERE p.id IS NULL) AS orphan_values "
            f"FROM (SELECT DISTINCT * FROM {child}) c "
            f"LEFT JOIN (SELECT DISTINCT id FROM {parent}) p ON p.id = c.{column} "
            f"WHERE c.{column} IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


NULL_VIOLATIONS_SQL = _null_violations_sql()
DUPLICATE_KEYS_SQL = _duplicate_keys_sql()
ORPHAN_REFERENCES_SQL = _orphan_references_sql()

WEEK_CALENDAR_VIOLATIONS_SQL = """
SELECT id, order_detail_id, start_date, end_date,
       CAST(end_date - start_date + 1 AS INTEGER) AS day_count
FROM order_detail_week WHERE end_date <> start_date + 6
"""

SPOT_OUTSIDE_WEEK_SQL = """
SELECT s.id AS order_spot_id, s.order_detail_week_id, s.run_date, w.start_date AS week_start_date,
       w.end_date AS week_end_date, CAST(s.run_date - w.start_date AS INTEGER) AS offset_days
FROM (SELECT DISTINCT * FROM order_spot) s JOIN order_detail_week w ON w.id = s.order_detail_week_id
WHERE s.run_date < w.start_date OR s.run_date > w.end_date
"""

WEEKDAY_MISMATCH_SPOTS_SQL = f"""
WITH b AS ({BOOKED_USAGE_SQL}),
r AS (SELECT b.*, s.run_date, lower(dayname(s.run_date)) AS weekday
      FROM b JOIN (SELECT DISTINCT id, run_date FROM order_spot) s ON s.id = b.order_spot_id)
SELECT order_spot_id, package_vehicle_id, run_date, weekday FROM r
WHERE CASE weekday WHEN 'monday' THEN monday WHEN 'tuesday' THEN tuesday
                   WHEN 'wednesday' THEN wednesday WHEN 'thursday' THEN thursday
                   WHEN 'friday' THEN friday WHEN 'saturday' THEN saturday
                   ELSE sunday END = false
"""

VALIDITY_MISMATCH_SPOTS_SQL = f"""
WITH b AS ({BOOKED_USAGE_SQL})
SELECT b.order_spot_id, b.package_vehicle_id, s.run_date, b.start_date, b.end_date
FROM b JOIN (SELECT DISTINCT id, run_date FROM order_spot) s ON s.id = b.order_spot_id
WHERE s.run_date < b.start_date OR s.run_date > b.end_date
"""


def _stage_inventory_tables_sql() -> str:
    parts = []
    for table in schemas.INVENTORY_TABLES:
        rules = [f"{c} IS NULL" for c in A.not_null_columns(table)]
        rules += [f"({c} IS NOT NULL AND length({c}) <> 1)"
                  for c in schemas.ONE_CHARACTER_COLUMNS.get(table, ())]
        rules.append("id IN (SELECT id FROM (SELECT DISTINCT * FROM {t}) GROUP BY id "
                     "HAVING count(*) > 1)".format(t=table))
        reject = " OR ".join(rules)
        parts.append(
            f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read, "
            f"count(*) AS distinct_rows, count(*) FILTER (WHERE {reject}) AS rows_rejected, "
            f"count(*) FILTER (WHERE NOT ({reject})) AS rows_written "
            f"FROM (SELECT DISTINCT * FROM {table})")
    return "\nUNION ALL\n".join(parts)


STAGE_INVENTORY_TABLES_SQL = _stage_inventory_tables_sql()
