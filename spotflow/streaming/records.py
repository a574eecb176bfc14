"""Loading record files into the record table as they appear in the drop folder.

The listing arrives as a stream of newly found files. A file path seen again
(after a restart or a re-listing) is dropped: each micro-batch stores the paths it
loaded and skips those of earlier batches, so that only paths are compared and file
contents never shuffle. A micro-batch writes its records and its failed files into its own
``batch_id`` partition with overwrite, so a replayed batch replaces rather
than doubles its rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spotflow import schemas
from spotflow.operators import records as R
from spotflow.session import checkpoint_root
from spotflow.sources import record_files as RF
from spotflow.sources import record_parsers as RP

LOAD_COLUMNS = ["path", "record_no", "patient_id", *R.DERIVED_COLUMNS]


def read_listing_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Newly found files (the ``record_file`` layout) as a stream of landed Parquet files."""
    return (spark.readStream.schema(schemas.RECORD_FILE)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def _new_paths(batch: DataFrame, loaded: str, batch_id: int) -> DataFrame:
    """Paths of this batch that no earlier batch has loaded."""
    paths = batch.select("path").distinct()
    try:
        earlier = batch.sparkSession.read.parquet(loaded).where(F.col("batch_id") < batch_id)
    except AnalysisException:
        return paths
    return paths.join(earlier.select("path"), "path", "left_anti")


def _load_batch(table: str, failures: str):
    loaded = f"{table}_paths"

    def load(batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(batch.sparkSession)
        new = _new_paths(batch, loaded, batch_id).checkpoint()
        parsed = RP.parse_files(RF.discover_record_files(batch, with_content=True))
        # A file listed twice in one batch is parsed twice; its rows are then equal.
        raw = (parsed.join(new, "path", "left_semi").dropDuplicates(["path", "record_no"])
               .checkpoint())
        new.write.mode("overwrite").parquet(f"{loaded}/batch_id={batch_id}")
        rows = R.derive_emr_columns(RP.typed_records(raw)).select(*LOAD_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        (R.record_file_failures(RP.file_outcomes(raw)).write.mode("overwrite")
         .parquet(f"{failures}/batch_id={batch_id}"))
    return load


def start_record_load(files: DataFrame, table: str, failures: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Load each newly found record file once into ``table``; report files without records."""
    writer = (files.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_load_batch(table, failures)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_records(spark: SparkSession, table: str) -> DataFrame:
    """The record table as loaded so far."""
    return spark.read.parquet(table).select(*LOAD_COLUMNS)
