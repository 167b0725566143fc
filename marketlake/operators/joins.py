"""Joins that let adaptive query execution (AQE) split skewed partitions."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to per-key aggregates. Null keys match each other, as in `groupBy`.

    Spark splits a skewed join partition across tasks only if both sides come directly from a
    shuffle. A side just aggregated on the join key does not, so a plain join would leave the hot
    key of `df` in one task. The null-safe comparison forces a separate shuffle of `aggregates`.
    """
    key_aliases = {
        key: f"_group_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()),
    )
    return df.join(
        aggregates.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())
