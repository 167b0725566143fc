"""Save and load trained models as NumPy archives for reuse across corpora. Loading never executes stored code."""

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from marketlake.files import FileSystemClient


def write_arrays(
    spark: SparkSession, path: str, kind: str, **arrays: ArrayLike
) -> None:
    """Write the arrays to a new archive atomically. Fails if the file already exists."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, kind=kind, **arrays)
    FileSystemClient(spark, path).create_bytes(path, buffer.getvalue())


def read_arrays(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(FileSystemClient(spark, path).read_bytes(path))) as archive:
        if archive.get("kind") != kind:
            raise ValueError(f"{path} holds no {kind}")
        return dict(archive)
