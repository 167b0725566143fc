"""Hot key detection for skewed data. It affects only the choice of query plan, never the query result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from marketlake.operators.lineage import materialize_with_count
from marketlake.session import shuffle_partitions

# A key is hot if its row count exceeds both this threshold and the average shuffle partition size.
SMALL_GROUP_SETTING = "spark.marketlake.smallGroupRows"
SMALL_GROUP_ROWS = 20_000

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 50


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether grouping by `keys` yields a hot key, estimated in a single pass over those columns."""
    spark = df.sparkSession
    max_size, row_count = (
        _estimate_group_sizes(df, keys, _hot_key_threshold(spark, 0))
        .agg(F.max("_size"), F.sum("_size"))
        .first()
    )
    return max_size is not None and max_size > _hot_key_threshold(spark, row_count)


def find_hot_keys(
    df: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame | None:
    """Return the hot keys, or None. The partition count roughly bounds their number, so they can be broadcast."""
    threshold = _hot_key_threshold(df.sparkSession, row_count)
    if row_count <= threshold:
        return None
    hot_keys, hot_key_count = materialize_with_count(
        _estimate_group_sizes(df, keys, threshold).filter(col("_size") > threshold)
    )
    return hot_keys.drop("_size") if hot_key_count else None


def _hot_key_threshold(spark: SparkSession, row_count: float) -> float:
    min_threshold = int(spark.conf.get(SMALL_GROUP_SETTING, str(SMALL_GROUP_ROWS)))
    return max(min_threshold, row_count / shuffle_partitions(spark))


def _estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    return (
        df.select(*keys)
        .sample(fraction, seed=1)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("_size"))
    )
