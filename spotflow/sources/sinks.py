"""Writing job results: full snapshots, partition-at-a-time stores and versioned tables.

Without a transactional table format, every store here is a Parquet folder
written with ``overwrite``. A snapshot is one folder per run (a rerun replaces
it, never duplicates it); a partitioned store keeps one folder per key so a
failed run can be redone alone; a versioned table is written anew and then
marked as finished. Merges by key are in :mod:`spotflow.sources.keyed_store`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Replace the folder ``path`` with ``df`` and return the stored rows, read back lazily."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored snapshot with its known schema."""
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, path: str, columns: list[str] | tuple[str, ...] | None = None,
                mode: str = "overwrite") -> None:
    """Store a query result by column list (an insert from a select)."""
    (df.select(*columns) if columns else df).write.mode(mode).parquet(path)


def write_database(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                   properties: dict[str, str] | None = None, batch_size: int = 10_000,
                   connections: int | None = None) -> None:
    """Load rows into a SQL database table over JDBC, one connection per partition.

    ``connections`` caps the number of concurrent connections (Spark coalesces
    to that many partitions); ``overwrite`` replaces the previous load, so a
    rerun never doubles rows.
    """
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if connections:
        writer = writer.option("numPartitions", connections)
    writer.jdbc(url, table, properties=properties or {})


def current_version(spark: SparkSession, path: str) -> int | None:
    """The highest finished version of a versioned table, or None for a new table."""
    try:
        marks = spark.read.schema("version bigint").parquet(f"{path}/_finished")
    except AnalysisException:
        return None
    return marks.agg(F.max("version")).first()[0]


def write_version(df: DataFrame, path: str, version: int) -> DataFrame:
    """Write ``df`` as ``version`` of a versioned table, then add a mark that it is finished.

    Readers take the highest marked version. Marks are only ever added, so a write
    that stops at any point leaves the version before it in force.
    """
    spark = df.sparkSession
    target = f"{path}/version={version}"
    df.write.mode("overwrite").parquet(target)
    spark.createDataFrame([(version,)], "version bigint").write.mode("append").parquet(
        f"{path}/_finished")
    return spark.read.schema(df.schema).parquet(target)


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The current version of a versioned table, or None when there is none yet."""
    version = current_version(spark, path)
    if version is None:
        return None
    return spark.read.schema(schema).parquet(f"{path}/version={version}")
