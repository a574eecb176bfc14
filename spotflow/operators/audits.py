"""Data-quality audits of the inventory tables and the curated staging job.

The inventory schema declares keys and NOT NULL rules but nothing enforces
them on Parquet, so these jobs check them after the fact: cells that break a
NOT NULL or one-character rule, keys that occur on several rows, references
to missing rows, malformed weeks and spots outside their week. Each check is
one pass (plus one shuffle where rows must meet their key) per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotflow import schemas
from spotflow.operators.usage import distinct_spots
from spotflow.sources.tables import InventoryTables

#: References between inventory tables: (child table, child column, parent table).
LINKS = (
    ("order_detail", "order_header_id", "order_header"),
    ("order_detail", "package_id", "ad_package"),
    ("order_detail_week", "order_detail_id", "order_detail"),
    ("order_spot", "order_detail_week_id", "order_detail_week"),
    ("package_vehicle", "package_id", "ad_package"),
    ("package_vehicle", "vehicle_id", "vehicle"),
    ("package_vehicle", "spot_type_id", "spot_type"),
    ("package_vehicle_move", "source_package_vehicle_id", "package_vehicle"),
    ("package_vehicle_move", "target_package_vehicle_id", "package_vehicle"),
    ("package_vehicle_move", "source_order_detail_week_id", "order_detail_week"),
    ("package_vehicle_move", "target_order_detail_week_id", "order_detail_week"),
    ("package_vehicle_move", "source_order_spot_id", "order_spot"),
    ("package_vehicle_move", "target_order_spot_id", "order_spot"),
)

_WEEKDAY_NAMES = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")


def not_null_columns(table: str) -> list[str]:
    """Columns the inventory schema declares NOT NULL."""
    nullable = schemas.NULLABLE_COLUMNS.get(table, frozenset())
    return [c for c in schemas.INVENTORY_TABLES[table].fieldNames() if c not in nullable]


def rule_breaks(table: str) -> Column:
    """An array of (column_name, rule) structs for each rule a row breaks; empty when clean."""
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                 F.lit("not_null").alias("rule")))
              for c in not_null_columns(table)]
    for c in schemas.ONE_CHARACTER_COLUMNS.get(table, ()):
        checks.append(F.when(F.col(c).isNotNull() & (F.char_length(c) != 1),
                             F.struct(F.lit(c).alias("column_name"), F.lit("width").alias("rule"))))
    return F.array_compact(F.array(*checks))


def null_violations(tables: InventoryTables) -> DataFrame:
    """One row per table, row id, column and broken rule ('not_null' or 'width')."""
    parts = []
    for name, df in tables.items():
        parts.append(df.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                               F.explode(rule_breaks(name)).alias("v"))
                     .select("table_name", "row_id", "v.column_name", "v.rule"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def duplicate_keys(tables: InventoryTables) -> DataFrame:
    """Key values found on two or more rows, with the number of distinct rows behind them."""
    parts = []
    for name, df in tables.items():
        row = F.struct(*df.columns)
        parts.append(df.groupBy("id")
                     .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(row).alias("distinct_rows"))
                     .where(F.col("rows") >= 2)
                     .select(F.lit(name).alias("table_name"), "id", "rows", "distinct_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_references(tables: InventoryTables) -> DataFrame:
    """Per link: checked child rows, rows whose reference finds no parent, and distinct such values.

    Child values are counted per value first (partial aggregation collapses a
    hot reference, such as a blanket week, before the shuffle); the distinct
    values then meet the distinct parent ids in one left join.
    """
    parts = []
    for child, column, parent in LINKS:
        values = (getattr(tables, child).distinct().select(F.col(column).alias("value"))
                  .where(F.col("value").isNotNull())
                  .groupBy("value").agg(F.count(F.lit(1)).alias("_rows")))
        parents = (getattr(tables, parent).select(F.col("id").alias("value")).distinct()
                   .withColumn("_found", F.lit(True)))
        missing = F.col("_found").isNull()
        parts.append(values.join(parents, "value", "left").agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("checked_rows"),
            F.coalesce(F.sum(F.when(missing, F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
            F.count(F.when(missing, 1)).alias("orphan_values"))
            .select(F.lit(f"{child}.{column}").alias("link"), "checked_rows", "orphan_rows",
                    "orphan_values"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def week_calendar_violations(weeks: DataFrame) -> DataFrame:
    """Order weeks whose end is not six days after their start, with their day count."""
    return (weeks.where(F.col("end_date") != F.date_add("start_date", 6))
            .select("id", "order_detail_id", "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).cast("int").alias("day_count")))


def spot_outside_week(tables: InventoryTables) -> DataFrame:
    """Spots whose run date is outside their (existing) order week, with the offset in days."""
    spots = distinct_spots(tables.order_spot).select(
        F.col("id").alias("order_spot_id"), "order_detail_week_id", "run_date")
    weeks = tables.order_detail_week.select(
        F.col("id").alias("order_detail_week_id"), F.col("start_date").alias("week_start_date"),
        F.col("end_date").alias("week_end_date"))
    joined = spots.join(weeks, "order_detail_week_id")
    return (joined.where((F.col("run_date") < F.col("week_start_date"))
                         | (F.col("run_date") > F.col("week_end_date")))
            .select("order_spot_id", "order_detail_week_id", "run_date", "week_start_date",
                    "week_end_date",
                    F.datediff("run_date", "week_start_date").cast("int").alias("offset_days")))


def with_run_date(usage: DataFrame, spots: DataFrame | None = None) -> DataFrame:
    """Usage rows with their spot's run date: kept as is when they carry it, else joined."""
    if spots is None:
        if "run_date" not in usage.columns:
            raise ValueError("usage rows without run_date need the spot table")
        return usage
    run_dates = distinct_spots(spots).select(F.col("id").alias("order_spot_id"), "run_date")
    return usage.join(run_dates, "order_spot_id")


def weekday_mismatch(booked: DataFrame, spots: DataFrame | None = None) -> DataFrame:
    """Booked rows whose spot runs on a weekday the package vehicle is not flagged for."""
    rows = with_run_date(booked, spots)
    flags = F.array(*[F.col(day) for day in _WEEKDAY_NAMES])
    index = F.dayofweek("run_date")
    names = F.array(*[F.lit(day) for day in _WEEKDAY_NAMES])
    return (rows.where(F.element_at(flags, index) == F.lit(False))
            .select("order_spot_id", "package_vehicle_id", "run_date",
                    F.element_at(names, index).alias("weekday")))


def validity_mismatch(booked: DataFrame, spots: DataFrame | None = None) -> DataFrame:
    """Booked rows whose spot runs outside the package vehicle's validity dates."""
    rows = with_run_date(booked, spots)
    return (rows.where((F.col("run_date") < F.col("start_date"))
                       | (F.col("run_date") > F.col("end_date")))
            .select("order_spot_id", "package_vehicle_id", "run_date", "start_date", "end_date"))


def flag_rejects(table: str, df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with their copy count and the reasons each is rejected.

    ``reasons`` is empty when the row is kept. A row is rejected when it breaks
    a NOT NULL or one-character rule, or when its id also appears on another,
    different distinct row. ``copies`` counts the raw rows merged into it.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    conflicts = (distinct.groupBy("id").agg(F.count(F.lit(1)).alias("_versions"))
                 .where(F.col("_versions") > 1).select("id", F.lit(True).alias("_conflict")))
    flagged = distinct.join(conflicts, "id", "left")
    breaks = F.transform(rule_breaks(table), lambda v: F.concat(v["rule"], F.lit(":"),
                                                              v["column_name"]))
    conflict = F.when(F.col("_conflict"), F.array(F.lit("conflicting_id"))).otherwise(
        F.array().cast("array<string>"))
    return flagged.select(*df.columns, "copies", F.concat(breaks, conflict).alias("reasons"))
