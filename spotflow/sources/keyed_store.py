"""Tables that merges keep current by key, rewriting only the buckets that change.

Rows lie in buckets by the hash of their key. A merge reads the buckets that its new rows
fall into, writes them anew into a folder of its own, and then adds one mark, a single
file, that names them. Readers take each bucket from its last marked folder, so a merge that
stops at any point changes nothing, and the other buckets are never touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotflow.session import checkpoint_root

#: Buckets of a new table; its marks keep the number. Size it so that a bucket fits a task.
BUCKETS = 64

#: What tells one file, or one version of it, from another.
FILE_ID = ["path", "modification_time", "length"]


def _read_existing(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _marks(spark: SparkSession, path: str) -> tuple[dict[int, int], int, int | None]:
    """The merge that last wrote each bucket, the number of the last merge, and of buckets."""
    marks = _read_existing(spark, f"{path}/_merges", "merge long, bucket int, buckets int")
    rows = [] if marks is None else marks.groupBy("bucket").agg(
        F.max("merge").alias("merge"), F.max("buckets").alias("buckets")).collect()
    return ({row.bucket: row.merge for row in rows}, max((row.merge for row in rows), default=0),
            rows[0].buckets if rows else None)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType,
               only: set[int] | None = None) -> DataFrame:
    """The current rows of the table at ``path``, or of some of its buckets; none if it is new."""
    current, _, _ = _marks(spark, path)
    folders = [f"{path}/merge={merge}/bucket={bucket}" for bucket, merge in sorted(current.items())
               if only is None or bucket in only]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def merge_by_key(rows: DataFrame, path: str, key: str, pick: Callable[[DataFrame], DataFrame],
                 buckets: int = BUCKETS) -> list[int]:
    """Merge ``rows`` into the table at ``path``; returns the buckets that were rewritten.

    ``pick`` chooses which rows stay of those that share a key. Stored and new rows compete
    on equal terms, so merging the same rows twice leaves the table as it was.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    _, last, known = _marks(spark, path)
    buckets = known or buckets
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    fresh = pick(rows).checkpoint()
    touched = sorted(row[0] for row in fresh.select(bucket).distinct().collect())
    if not touched:
        return []
    stored = read_keyed(spark, path, fresh.schema, set(touched))
    merged = pick(stored.unionByName(fresh)).withColumn("bucket", bucket)
    folder = f"{path}/merge={last + 1}"
    merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
    marks = [(last + 1, bucket, buckets) for bucket in touched]
    (spark.createDataFrame(marks, "merge long, bucket int, buckets int").coalesce(1)
     .write.mode("append").parquet(f"{path}/_merges"))
    return touched


def merge_new_files(files: DataFrame, path: str, key: str,
                    read: Callable[[DataFrame], DataFrame],
                    pick: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge the rows of files that are new since the last call; returns the current table.

    ``read`` turns files (with ``content``) into rows. Loaded files are listed beside the
    table, and only files missing there are read. The list grows after the merge: if a load
    stops between the two, its files are merged again, which changes nothing.
    """
    spark = files.sparkSession
    checkpoint_root(spark)
    loaded = _read_existing(spark, f"{path}/_files",
                            "path string, modification_time timestamp, length long")
    fresh = files.select(*FILE_ID)
    if loaded is not None:
        fresh = fresh.join(loaded, FILE_ID, "left_anti").checkpoint()
        files = files.join(fresh, FILE_ID, "left_semi")
    rows = read(files)
    if not fresh.isEmpty():
        merge_by_key(rows, path, key, pick)
        fresh.write.mode("append").parquet(f"{path}/_files")
    return read_keyed(spark, path, pick(rows).schema)
