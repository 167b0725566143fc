"""Top-N rows per key, with the limit applied both before and after the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import materialize_with_count


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with the row number in `place`.

    For `n` below 1,000 Spark applies the limit in every map task, so each task shuffles at most `n`
    rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str] | None = None
) -> DataFrame:
    """Return the greatest row per key by `order_cols` (default: all non-key columns). Nulls sort lowest."""
    order_cols = order_cols or [name for name in rows.columns if name not in keys]
    return top_per_key(
        rows, keys, [desc_nulls_last(name) for name in order_cols], 1
    ).drop("place")


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like `max_row_per_key`, sorting only the rows with duplicate keys.

    Intended for tables with few duplicates. Triggers a Spark job when called.
    """
    duplicate_keys, duplicate_key_count = materialize_with_count(
        rows.groupBy(*keys).count().filter("count > 1").drop("count")
    )
    if not duplicate_key_count:
        return rows
    deduplicated = max_row_per_key(
        join_group_aggregates(rows, duplicate_keys, keys, "semi"), keys
    )
    return join_group_aggregates(rows, duplicate_keys, keys, "anti").unionByName(
        deduplicated
    )
