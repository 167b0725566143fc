"""Review, order and lifetime value metrics per customer account or per person."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    row_number,
    when,
)

from marketlake.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null, ratio
from marketlake.operators.lineage import materialize
from marketlake.plans.by_order import (
    distinct_items,
    distinct_reviews,
    item_totals,
    review_totals,
)
from marketlake.plans.order_buckets import lone_reviews
from marketlake.plans.sales import PERSON_ID, with_person
from marketlake.sources.market import Market


def customer_experience(market: Market) -> DataFrame:
    """Build the classic customer experience table, with one row per account.

    It is defined over the join of each order's items and reviews, so `ltv` is multiplied by the order's
    review count and the mean score is weighted by its item count. That join is never executed: its
    fan-out is applied as a weight on the order's totals. Duplicate keys fan out as they would in the join.
    """
    order_copies = col("order_copies")
    metrics = _compute_owner_metrics(
        market,
        _count_order_duplicates(market),
        market.items,
        market.reviews,
        "customer_id",
        price_weight=order_copies * coalesce("review_rows", lit(1)),
        score_weight=order_copies * coalesce("item_rows", lit(1)),
    )
    return (
        market.customers.groupBy("customer_id")
        .agg(count("*").alias("account_copies"))
        .join(metrics, "customer_id", "left")
        .join(
            _review_counts(market, market.orders, "customer_id"), "customer_id", "left"
        )
        .select("customer_id", *_metric_columns(col("spent") * col("account_copies")))
    )


def customer_experience_by_person(market: Market) -> DataFrame:
    """Build one row per person across all their accounts, using deduplicated items and reviews."""
    unit_weight = lit(1)
    orders = materialize(
        with_person(market.orders, market).select(
            "order_id", PERSON_ID, "order_approved_at"
        )
    )
    items = distinct_items(market, "price")
    reviews = distinct_reviews(market.reviews, "order_id", "review_score")
    metrics = _compute_owner_metrics(
        market,
        orders,
        items,
        reviews,
        PERSON_ID,
        price_weight=unit_weight,
        score_weight=unit_weight,
    )
    return (
        market.customers.dropna(subset=PERSON_ID)
        .groupBy(PERSON_ID)
        .agg(count("*").alias("qty_accounts"))
        .join(metrics, PERSON_ID, "left")
        .join(_review_counts(market, orders, PERSON_ID), PERSON_ID, "left")
        .select(PERSON_ID, "qty_accounts", *_metric_columns(col("spent")))
    )


def _count_order_duplicates(market: Market) -> DataFrame:
    """Return one row per order and account, with its source row count in `order_copies`."""
    if market.has_unique_parents:
        return market.orders.withColumn("order_copies", lit(1))
    return market.orders.groupBy("order_id", "customer_id").agg(
        count("*").alias("order_copies"),
        F.max("order_approved_at").alias("order_approved_at"),
    )


def _compute_owner_metrics(
    market: Market,
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    owner_key: str,
    price_weight: Column,
    score_weight: Column,
) -> DataFrame:
    """Compute metrics for each owner (account or person) with orders. `orders` must be unique per order and owner."""
    # If an order is duplicated anyway, count its singleton reviews only once. Only bucketed markets flag them.
    dedup_window = Window.partitionBy("order_id", owner_key).orderBy(owner_key)
    is_first = row_number().over(dedup_window) == 1 if market.is_bucketed else lit(True)
    orders_with_items = orders.withColumn("is_first", is_first).join(
        item_totals(items), "order_id", "left"
    )
    return (
        _repartition_by_owner(
            market,
            orders_with_items.join(
                review_totals(reviews, lone_reviews(market)), "order_id", "left"
            ),
            owner_key,
        )
        .groupBy(owner_key)
        .agg(
            ratio(
                F.sum(col("score_sum") * score_weight),
                F.sum(col("scored_rows") * score_weight),
            ).alias("score"),
            F.max("order_approved_at").alias("last_order_date"),
            count("*").alias("qty_orders"),
            F.sum(col("price_sum") * price_weight).alias("spent"),
            F.sum(when(col("is_first"), col("lone_reviews"))).alias("lone"),
        )
    )


def _review_counts(market: Market, orders: DataFrame, owner_key: str) -> DataFrame:
    """Count distinct review ids per owner. An id can span orders, so per-order counts cannot be summed."""
    order_reviews = _repartition_by_owner(
        market,
        orders.join(market.reviews.dropna(subset="review_id"), "order_id"),
        owner_key,
    )
    return order_reviews.groupBy(owner_key).agg(
        count_distinct("review_id").alias("qty_reviews")
    )


def _repartition_by_owner(market: Market, df: DataFrame, owner_key: str) -> DataFrame:
    """Co-partition `df` with the customers table if it is bucketed, to avoid shuffling the customers."""
    return (
        df.repartition(market.account_buckets, owner_key)
        if market.account_buckets
        else df
    )


def _metric_columns(ltv: Column) -> list[Column]:
    return [
        (zero_if_null("qty_reviews") + zero_if_null("lone")).alias("qty_reviews"),
        col("score").alias("avg_review_score"),
        col("last_order_date"),
        zero_if_null("qty_orders").alias("qty_orders"),
        ltv.cast(MONEY_TOTAL_TYPE).alias("ltv"),
    ]
