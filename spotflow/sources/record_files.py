"""Finding record files and the CSV manifest of found files.

The drop-folder listing is a DataFrame with one row per file (``path``,
``modification_time``, ``length``, ``content``): either the stored
``record_file`` table or :func:`list_folder` over a live folder. Discovery is a
filter on the file name, so it is one parallel pass over the listing.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Extensions of record files, matched without regard to case.
RECORD_EXTENSIONS = ("xml", "txt", "xlsx")

MANIFEST_COLUMN = "FullName"
MANIFEST_SCHEMA = T.StructType([T.StructField(MANIFEST_COLUMN, T.StringType(), True)])


def file_name(path: F.Column) -> F.Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_kind(path: F.Column) -> F.Column:
    """The record-file extension in lower case, or NULL for any other file."""
    pattern = r"\.(" + "|".join(RECORD_EXTENSIONS) + r")$"
    kind = F.regexp_extract(F.lower(file_name(path)), pattern, 1)
    return F.when(kind == "", F.lit(None)).otherwise(kind)


def site_folder(path: F.Column) -> F.Column:
    """The first folder name in the path that starts with ``site_``, as written."""
    site = F.regexp_extract(path, r"(?:^|/)(site_[^/]*)/", 1)
    return F.when(site == "", F.lit(None)).otherwise(site)


def discover_record_files(listing: DataFrame, with_content: bool = False) -> DataFrame:
    """Record files of the listing at any depth: xml, txt or xlsx in any case.

    Hidden-looking names (``_x.txt``, ``.x.xml``), files in ``_`` folders, odd
    characters and empty files are all kept; other extensions are left out.
    """
    found = listing.withColumn("kind", file_kind(F.col("path"))).where(F.col("kind").isNotNull())
    cols = ["path", "kind", "length", "modification_time"]
    return found.select(*cols, "content") if with_content else found.select(*cols)


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """List a live folder recursively as a listing DataFrame (path, time, length, content).

    Uses Spark's ``binaryFile`` source; the content column is only read when a
    later step selects it. Note that Spark's file listing skips names starting
    with ``_`` or ``.``; such files need a listing from the storage system.
    """
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root))
    return df.select(F.col("path"), F.col("modificationTime").alias("modification_time"),
                     F.col("length"), F.col("content"))


def write_manifest(files: DataFrame, path: str) -> None:
    """Write found paths as CSV under the header ``FullName``, replacing the last manifest.

    Every value is double-quoted with inner quotes doubled, in UTF-8.
    """
    (files.select(F.col("path").alias(MANIFEST_COLUMN))
     .write.mode("overwrite")
     .option("header", True).option("quoteAll", True).option("escape", '"')
     .option("encoding", "UTF-8")
     .csv(path))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest back with its fixed one-column schema."""
    return (spark.read.schema(MANIFEST_SCHEMA)
            .option("header", True).option("escape", '"').option("encoding", "UTF-8")
            .csv(path))


_ENTRY_DDL = "path string, is_dir boolean, modification_time timestamp, length bigint"


def _child_path(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name


def _file_system(path: str):
    """The file system of a path or URI, whose names may hold spaces and other signs."""
    import pyarrow.fs as pafs

    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(quote(path, safe=":/@%"))


def _list_folders(batches):
    """List the direct entries of each folder in the batch (one folder per row)."""
    import pyarrow as pa
    import pyarrow.fs as pafs

    for batch in batches:
        paths, is_dir, times, lengths = [], [], [], []
        for folder in batch.column("folder").to_pylist():
            fs, base = _file_system(folder)
            for info in fs.get_file_info(pafs.FileSelector(base, recursive=False)):
                paths.append(_child_path(folder, info.base_name))
                is_dir.append(info.type == pafs.FileType.Directory)
                times.append(info.mtime)
                lengths.append(info.size if info.type == pafs.FileType.File else None)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(is_dir, pa.bool_()),
             pa.array(times, pa.timestamp("us", tz="UTC")), pa.array(lengths, pa.int64())],
            names=["path", "is_dir", "modification_time", "length"])


def _read_contents(batches):
    """Add each file's bytes to its listing row."""
    import pyarrow as pa

    for batch in batches:
        for i, path in enumerate(batch.column("path").to_pylist()):
            fs, base = _file_system(path)
            with fs.open_input_file(base) as handle:
                content = pa.array([handle.read()], pa.binary())
            row = batch.slice(i, 1)  # one file at a time, so that a task holds only one
            yield pa.RecordBatch.from_arrays(
                [row.column("path"), row.column("modification_time"), row.column("length"),
                 content], names=["path", "modification_time", "length", "content"])


def list_folder_complete(spark: SparkSession, root: str) -> DataFrame:
    """A complete recursive listing of ``root`` (path, time, length, content).

    Unlike Spark's file sources it keeps names starting with ``_`` or ``.``,
    files inside ``_`` folders and empty files. Folders are listed one level
    per round on executors through ``pyarrow.fs``; each round's folders are
    spread over tasks and the round's entries are checkpointed, so no listing
    passes through the Spark driver. File contents are read on executors.
    """
    from spotflow.session import checkpoint_root

    checkpoint_root(spark)
    folders = spark.createDataFrame([(root,)], "folder string")
    found = []
    while True:
        entries = folders.mapInArrow(_list_folders, _ENTRY_DDL).checkpoint()
        found.append(entries.where(~F.col("is_dir")).drop("is_dir"))
        folders = entries.where(F.col("is_dir")).select(F.col("path").alias("folder"))
        if folders.limit(1).count() == 0:
            break
        folders = folders.repartition(max(1, spark.sparkContext.defaultParallelism))
    files = found[0]
    for more in found[1:]:
        files = files.unionByName(more)
    return files.mapInArrow(_read_contents, "path string, modification_time timestamp, "
                                            "length bigint, content binary")
