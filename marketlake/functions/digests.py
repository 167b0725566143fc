"""Row hashing for compact comparison of entire rows."""

from pyspark.sql import Column
from pyspark.sql.functions import sha2, struct, to_json, unhex

_FULL_PRECISION_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def row_digest(*columns: str) -> Column:
    """Return the SHA-256 of the column names and values. Unlike Spark's `hash`, it is sensitive to null position."""
    return unhex(sha2(to_json(struct(*columns), _FULL_PRECISION_OPTIONS), 256))
