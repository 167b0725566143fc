"""Exact medians without collecting a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from marketlake.operators.running import group_sum, running_sum, with_window_measures


def median_per_group(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return the `value_count` and exact `median` of each group's non-null values, without casting them first.

    Rows are aggregated to value counts before sorting. Even-sized groups use the mean of the two middle values.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("_copies"))
    )
    cumulative = with_window_measures(
        counts,
        by,
        [value_col],
        _reached=running_sum("_copies"),
        value_count=group_sum("_copies"),
    )
    cumulative_count = col("_reached")
    group_size = col("value_count")
    is_middle_value = (2 * cumulative_count >= group_size) & (
        2 * (cumulative_count - col("_copies")) <= group_size
    )
    return (
        cumulative.filter(is_middle_value)
        .groupBy(*by)
        .agg(
            F.max(group_size).alias("value_count"),
            ((F.min(value_col) + F.max(value_col)) / 2).alias("median"),
        )
    )
