"""Shared streaming utilities: file sources, and checkpoints stored alongside the target table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from marketlake.operators.lineage import scratch_scope
from marketlake.session import new_scratch_folder, shuffle_partitions
from marketlake.sources.database import Database


@dataclass(frozen=True)
class Pace:
    """Rate limit, trigger and retention settings. Without an `interval`, the stream stops once it has caught up.

    Each micro-batch commits a table version, and a query must finish reading it within `kept_versions` further commits.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    kept_versions: int = 16


class BucketedLookup:
    """A static lookup table, written once and hash-bucketed by key, so a micro-batch reads only the buckets for its keys."""

    def __init__(self, rows: DataFrame, key: str):
        spark = rows.sparkSession
        self._key = key
        self._bucket = pmod(xxhash64(key), lit(shuffle_partitions(spark)))
        rows = rows.withColumn("_bucket", self._bucket)
        folder = f"{new_scratch_folder(spark).path}/rows"
        rows.hint("rebalance", "_bucket").write.parquet(folder, partitionBy="_bucket")
        self._stored = spark.read.schema(rows.schema).parquet(folder)

    def join(self, batch_df: DataFrame) -> DataFrame:
        buckets = [
            bucket for (bucket,) in batch_df.select(self._bucket).distinct().collect()
        ]
        return batch_df.join(
            self._stored.filter(col("_bucket").isin(buckets)).drop("_bucket"), self._key
        )


def rate_limited_reader(spark: SparkSession, config: Pace) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", config.files_per_batch)


def read_parquet_stream(
    spark: SparkSession, source_path: str, schema: StructType, config: Pace
) -> DataFrame:
    """Stream the Parquet files under `source_path` as they arrive."""
    return (
        rate_limited_reader(spark, config)
        .schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(source_path)
    )


def start(
    rows: DataFrame,
    lake: Database,
    table: str,
    write_batch: Callable[[DataFrame, int], None],
    config: Pace,
) -> StreamingQuery:
    """Call `write_batch` on each micro-batch, then clean up its scratch tables. A restart resumes from the checkpoint."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{lake.path(table)}/_progress")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def create_if_missing(
    lake: Database, table: str, schema: StructType, view: str | None = None
) -> None:
    """Create an empty target table if missing, so it can be queried before the first micro-batch."""
    if not lake.exists(table):
        lake.commit(table, schema, [], notes={"batch": -1}, view=view)


def commit_batch(
    lake: Database, table: str, folders: list[str], batch_id: int, config: Pace = Pace()
) -> None:
    """Append staged folders idempotently. The table records its last batch ID, so a batch replayed after a restart is skipped."""
    last_batch_id = lake.notes(table)["batch"]
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table} is ahead of its stream, whose progress must have been lost"
        )
    if batch_id > last_batch_id:
        lake.append(table, folders, {"batch": batch_id})
        lake.release_superseded(table, config.kept_versions)
