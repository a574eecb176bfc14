"""Reading large tab-separated record files by several tasks each.

Spark splits the files at line starts. Each task numbers the lines of its ranges from 0 and
reports how many there were; the lines in the ranges before then give every record
the number that it has in its file. No task sees more than its own ranges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotflow.session import checkpoint_root
from spotflow.sources.record_parsers import LOADED, NO_RECORDS, OUTPUT_BATCH_ROWS, line_record

RANGE = ["path", "modification_time", "length", "range_start"]
FIELDS = ["patient_id", "name", "plan", "labs_json", "claims_json"]
_RANGES_DDL = ("path string, modification_time timestamp, length long, range_start long, "
               "line_no long, line_count long, " + ", ".join(f"{f} string" for f in FIELDS))


def _parse_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of records, and behind each range one row with its ``line_count``."""
    types = [pa.string(), pa.timestamp("us", tz="UTC"), pa.int64(), pa.int64(), pa.int64(),
             pa.int64(), *[pa.string()] * len(FIELDS)]
    names = [*RANGE, "line_no", "line_count", *FIELDS]
    held: list[tuple] = []
    current, count = None, 0

    def emit() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*held), types)], names=names)

    no_record = [None] * len(FIELDS)
    for batch in batches:
        for *place, line in zip(*(column.to_pylist() for column in batch.columns)):
            if place != current:
                if current:
                    held.append((*current, None, count, *no_record))
                current, count = place, 0
            record = line_record(count, line)
            if record:
                held.append((*place, count, None, *(record[f] for f in FIELDS)))
            count += 1
            if len(held) >= OUTPUT_BATCH_ROWS:
                yield emit()
                held = []
    if current:
        held.append((*current, None, count, *no_record))
        yield emit()


def parse_large_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Tab-separated record files by path, with the rows that ``parse_files`` gives for them.

    Tasks take ranges of ``spark.sql.files.maxPartitionBytes``. The parsed ranges are
    checkpointed, so that their line counts and their records come from the same split of the
    files. An empty file has no line and gives no row.
    """
    checkpoint_root(spark)
    exact = [re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths]  # no wildcards
    # Spark reports paths in URL form, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("lineSep", "\n").text(exact).select(
        path.alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("_metadata.file_size").alias("length"),
        F.col("_metadata.file_block_start").alias("range_start"), F.col("value").cast("binary"))
    parsed = lines.mapInArrow(_parse_lines, _RANGES_DDL).checkpoint()

    before = (Window.partitionBy("path").orderBy("range_start")
              .rowsBetween(Window.unboundedPreceding, -1))
    ranges = parsed.where("line_count IS NOT NULL").select("path", "range_start", F.coalesce(
        F.sum("line_count").over(before), F.lit(0)).alias("lines_before"))
    numbered = (parsed.where("line_no IS NOT NULL").join(ranges, ["path", "range_start"])
                .withColumn("record_no", (F.col("lines_before") + F.col("line_no")).cast("int"))
                .where("record_no > 0"))  # line 0 is the header
    records = numbered.select("path", "modification_time", "length", F.lit(LOADED).alias("outcome"),
                              "record_no", *FIELDS)
    # The header is the only record-like line that a file without records may have.
    is_record = F.col("line_no").isNotNull() & ((F.col("range_start") > 0) | (F.col("line_no") > 0))
    outcomes = parsed.groupBy("path", "modification_time", "length").agg(
        F.when(F.bool_or(is_record), LOADED).otherwise(NO_RECORDS).alias("outcome"))
    pair = "array<struct<{}:string,{}:string>>"
    return records.unionByName(outcomes, allowMissingColumns=True).select(
        "path", F.lit("txt").alias("kind"), "modification_time", "length", "outcome", "record_no",
        "patient_id", F.lit(None).cast("string").alias("site"), "name", "plan", "labs_json",
        "claims_json", F.lit(None).cast(pair.format("lab_id", "test")).alias("labs_xml"),
        F.lit(None).cast(pair.format("claim_id", "cents")).alias("claims_xml"))
