"""Spark session settings and the shared storage locations jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

#: Settings every spotflow session should carry. AQE re-plans joins at run
#: time (broadcasting small shuffled sides, splitting skewed partitions), all
#: date and timestamp logic is defined in UTC, and streaming state (every move
#: id seen, for de-duplication) lives in RocksDB on local disk rather than in
#: executor heap, with changelog checkpoints so each batch uploads only its
#: changes. Arrow batches sent to Python are held to 64 MiB, since record
#: files travel as whole binary values.
SESSION_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.ui.enabled": "false",
}

#: Session setting naming the folder where jobs store their result tables.
OUTPUT_DIR_KEY = "spark.spotflow.output.dir"


def build_session(master: str | None = None, app_name: str = "spotflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`SESSION_DEFAULTS` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context). Only when neither is set does it fall back to a folder under
    the session's warehouse, which is shared storage on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not configured:
        configured = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """The folder where jobs store their tables: ``spark.spotflow.output.dir`` or the warehouse."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "spotflow")


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a stored table below :func:`output_root`."""
    return _join(output_root(spark), *parts)


def source_key(location: str) -> str:
    """A short stable name for a source folder, so stored state of two sources never mixes."""
    return hashlib.sha1(location.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _join(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    if "://" in base or base.startswith("file:"):
        return "/".join([base, *parts])
    return os.path.join(base, *parts)
