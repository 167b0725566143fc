"""Order-level transformations that most plans start from.

Deduplication, aggregation and joins all need an order's rows co-located. Normally they share a single
shuffle on `order_id`. If an order is a hot key, each step pre-aggregates or splits it independently instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from marketlake.functions.digests import row_digest
from marketlake.operators.joins import join_group_aggregates
from marketlake.sources.market import KEYS, Market


def gathered(market: Market, df: DataFrame, table: str = "order_items") -> DataFrame:
    """Repartition `df` by order, unless the market is bucketed or the source `table` has a hot order."""
    return (
        df
        if market.is_bucketed or market.has_hot_order(table)
        else df.repartition("order_id")
    )


def join_order_totals(
    market: Market, items: DataFrame, totals: DataFrame, how: str
) -> DataFrame:
    """Join a DataFrame derived from the `gathered` items to per-order aggregates, handling skew."""
    if market.has_hot_order("order_items"):
        return join_group_aggregates(items, totals, "order_id", how)
    return items.join(totals, "order_id", how)


def distinct_items(market: Market, *columns: str) -> DataFrame:
    """Return deduplicated items with their key and `columns`. Rows sharing a key are assumed to be identical."""
    return (
        gathered(market, market.items).select(*KEYS["order_items"], *columns).distinct()
    )


def distinct_payments(market: Market, *columns: str) -> DataFrame:
    """Return deduplicated payments with their key and `columns`."""
    return (
        gathered(market, market.payments, "order_payments")
        .select(*KEYS["order_payments"], *columns)
        .distinct()
    )


def distinct_reviews(reviews: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate identical reviews and select `columns`. A row digest avoids shuffling the long comments."""
    return (
        reviews.select(*columns, row_digest(*reviews.columns).alias("_digest"))
        .distinct()
        .drop("_digest")
    )


def item_totals(items: DataFrame, *keys: str) -> DataFrame:
    """Compute `item_rows`, `priced_rows` and `price_sum`, grouped by order and any additional `keys`."""
    return items.groupBy("order_id", *keys).agg(
        count("*").alias("item_rows"),
        count("price").alias("priced_rows"),
        F.sum("price").alias("price_sum"),
    )


def review_totals(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `review_rows`, `scored_rows`, `score_sum` and any `extra_aggs` per order."""
    return reviews.groupBy("order_id").agg(
        count("*").alias("review_rows"),
        count("review_score").alias("scored_rows"),
        F.sum("review_score").alias("score_sum"),
        *extra_aggs,
    )
