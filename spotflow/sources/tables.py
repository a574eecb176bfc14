"""Typed scans of the stored tables.

Every table is read with its explicit schema from :mod:`spotflow.schemas`, never
inferred, so a drifting file fails loudly instead of changing a type. Reads are
lazy: Catalyst prunes the columns a query does not use and pushes its filters
into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spotflow import schemas
from spotflow.session import _join


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one stored table ``<location>/<name>.parquet`` with its declared schema."""
    schema = schemas.ALL_TABLES[name]
    return spark.read.schema(schema).parquet(_join(location, f"{name}.parquet"))


@dataclass(frozen=True)
class InventoryTables:
    """The nine raw inventory tables, as lazy DataFrames."""

    order_header: DataFrame
    order_detail: DataFrame
    order_detail_week: DataFrame
    order_spot: DataFrame
    ad_package: DataFrame
    package_vehicle: DataFrame
    vehicle: DataFrame
    spot_type: DataFrame
    package_vehicle_move: DataFrame

    def items(self):
        return [(name, getattr(self, name)) for name in schemas.INVENTORY_TABLES]


def load_tables(spark: SparkSession, location: str) -> InventoryTables:
    """Typed scan of the nine inventory tables stored under ``location``."""
    return InventoryTables(**{name: read_table(spark, location, name)
                              for name in schemas.INVENTORY_TABLES})


def read_record_files(spark: SparkSession, location: str) -> DataFrame:
    """The drop-folder listing table: path, modification time, length and content."""
    return read_table(spark, location, "record_file")
