"""Utilities for running this package's Python code on Spark executors."""

import io
import zipfile
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marketlake.files import FileSystemClient
from marketlake.session import new_scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE = "marketlake-for-workers.zip"

# Task memory usage scales with the Arrow batch size. This default applies unless the session sets a value.
_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to the executors, unless it was loaded from an archive they already have."""
    if spark.conf.get(_BATCH_BYTES[0], None) is None:
        spark.conf.set(*_BATCH_BYTES)
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(_ARCHIVE) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    path = f"{new_scratch_folder(spark).path}/{_ARCHIVE}"
    fs = FileSystemClient(spark, path)
    fs.create_bytes(path, buffer.getvalue())
    sc.addPyFile(fs.qualified(path))


def rowwise_arrow_udf(
    function: Callable, return_type: DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `function` on the values of each row in a batch.

    Intended for processing whole texts, where the cost of each call far outweighs the loop overhead.
    """
    arrow_type = to_arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return pa.array(
            [function(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return arrow_udf(apply, return_type)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
