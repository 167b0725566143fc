"""Spark session setup, default job configuration and shared working directories."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from marketlake.files import FileSystemClient, OwnedDirectory

# Applied only to keys that are not already set on the session.
DEFAULTS = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress very well, so a skewed partition is slow long before it is large in bytes.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Writes with few partition values keep one file open for each instead of sorting every row.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Tables consist mostly of random IDs, which compress poorly with Snappy, Spark's default.
    "spark.sql.parquet.compression.codec": "zstd",
    # The streaming queries never expire state, so it must be stored on disk and checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("marketlake").config(
        map=dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply `DEFAULTS` to the session without overriding existing settings."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`, which every executor can reach."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> OwnedDirectory:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    return FileSystemClient(spark, checkpoint_dir).make_scratch_folder(checkpoint_dir)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
    return sc.getCheckpointDir()
