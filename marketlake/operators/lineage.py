"""Lineage truncation that tolerates executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from marketlake.session import new_scratch_folder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute `rows` once into a table under `spark.checkpoint.dir` and read that instead, in `spark` if given.

    Unlike an RDD checkpoint, the table has a known size and prunable columns, so later joins are
    planned on facts. It is removed at the end of the enclosing `scratch_scope`, or of the application.
    """
    spark = spark or df.sparkSession
    folder = new_scratch_folder(spark)
    if scope := _scope.get():
        scope.callback(folder.release)
    with _shuffle_file_cleanup(df.sparkSession):
        df.write.parquet(f"{folder.path}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder.path}/rows")


def materialize_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows, or only those matching `condition`, in the same pass."""
    return materialize_with_metrics(
        df, count("*") if condition is None else count_if(condition)
    )


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Materialize `df` and compute `aggregates` in the same pass. Return the DataFrame followed by their values."""
    observation = Observation()
    metric_names = [f"measure_{index}" for index in range(len(aggregates))]
    materialized = materialize(
        df.observe(
            observation,
            *(agg.alias(name) for agg, name in zip(aggregates, metric_names)),
        )
    )
    return materialized, *(observation.get[name] for name in metric_names)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that this thread materialized inside the block."""
    with ExitStack() as scope, _use_scope(scope):
        yield


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute`, then delete its intermediate tables."""
    outer_scope = _scope.get()
    with scratch_scope():
        result = compute()
        with _use_scope(outer_scope):
            return materialize(result)


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup inside the block, unless it is already configured.

    A materialized step's shuffle files are never read again, but Spark would keep them until garbage collection.
    """
    if spark.conf.get(_DROP_SHUFFLE_FILES, None) is not None:
        yield
        return
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.unset(_DROP_SHUFFLE_FILES)


@contextmanager
def _use_scope(scope: ExitStack | None) -> Iterator[None]:
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)
