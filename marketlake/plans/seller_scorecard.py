"""Classic and exact variants of the seller scorecard.

The classic table is defined over the join of every item with every review of its order and every
category of its seller. That join is never executed here: each side is pre-aggregated, and
its fan-out is applied as a weight.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    posexplode_outer,
    row_number,
    when,
)

from marketlake.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null, ratio
from marketlake.functions.status import is_canceled, is_delivered, is_standing
from marketlake.operators.lineage import materialize
from marketlake.operators.reach import count_reachable_targets, find_high_fanout_keys
from marketlake.plans.by_order import (
    distinct_items,
    distinct_reviews,
    gathered,
    item_totals,
    join_order_totals,
    review_totals,
)
from marketlake.plans.order_buckets import lone_reviews
from marketlake.plans.sales import CATEGORY, categorized_products
from marketlake.sources.market import Market

_SELLER_COLUMNS = ["seller_id", "seller_state", "seller_city"]


def product_counts(items: DataFrame) -> DataFrame:
    """Count item rows per seller and product. Even a hot product key is reduced to one row per seller."""
    return items.groupBy("seller_id", "product_id").agg(count("*").alias("item_count"))


def category_counts(items: DataFrame, products: DataFrame) -> DataFrame:
    """Count item rows per seller and category. Unmatched products are grouped under the null category."""
    return (
        product_counts(items)
        .join(products, "product_id", "left")
        .groupBy("seller_id", CATEGORY)
        .agg(F.sum("item_count").alias("item_count"))
    )


def rank_categories(counts: DataFrame) -> DataFrame:
    """Rank each seller's categories by descending item count, breaking ties by name with nulls last."""
    rank_window = Window.partitionBy("seller_id").orderBy(
        desc("item_count"), asc_nulls_last(CATEGORY)
    )
    return counts.withColumn(
        "category_rank", row_number().over(rank_window).cast("long")
    )


def sellers_performance(market: Market) -> DataFrame:
    """Build the classic scorecard, which existing dashboards depend on.

    A seller has one row for their top category and one, with a null category, for all the others.
    `seller_sold_amount` is multiplied by each order's review count and by the number of categories
    the row represents. The two averages are also weighted by fan-out, and duplicate keys fan out as in a join.
    """
    top_category = when(col("category_rank") == 1, col(CATEGORY)).alias(
        "most_sold_category"
    )
    category_groups = (
        rank_categories(category_counts(market.items, market.products))
        .groupBy("seller_id", top_category)
        .agg(count("*").alias("categories"))
    )
    order_fanout = coalesce("order_copies", lit(1))
    review_fanout = coalesce("review_rows", lit(1))
    metrics = _compute_seller_metrics(
        market,
        price_weight=order_fanout * review_fanout,
        score_weight=order_fanout * col("item_rows"),
        sold_weight=review_fanout,
    )
    sellers = market.sellers.groupBy(*_SELLER_COLUMNS).agg(
        count("*").alias("seller_copies")
    )
    sold_amount = col("sold") * col("seller_copies") * coalesce("categories", lit(1))
    return _build_scorecard(sellers, metrics, category_groups, sold_amount)


def sellers_performance_exact(market: Market) -> DataFrame:
    """Build one row per seller from deduplicated items and reviews. Blank categories are not ranked."""
    items = materialize(distinct_items(market, "seller_id", "product_id", "price"))
    reviews = materialize(
        distinct_reviews(market.reviews, "order_id", "review_id", "review_score")
    )
    deduped_market = market.replacing(order_items=items, order_reviews=reviews)
    top_category = (
        rank_categories(
            category_counts(items, categorized_products(market)).dropna(subset=CATEGORY)
        )
        .filter(col("category_rank") == 1)
        .select("seller_id", col(CATEGORY).alias("most_sold_category"))
    )
    unit_weight = lit(1)
    metrics = _compute_seller_metrics(
        deduped_market,
        price_weight=unit_weight,
        score_weight=unit_weight,
        sold_weight=unit_weight,
    )
    return _build_scorecard(market.sellers, metrics, top_category, col("sold"))


def _compute_seller_metrics(
    market: Market, price_weight: Column, score_weight: Column, sold_weight: Column
) -> DataFrame:
    """Compute metrics for each seller with items.

    The weights scale an order's contribution to the mean price, the mean score and the amount sold.
    A review id can span orders, so per-order counts cannot be summed. Unless an order has high review fan-out,
    the ids are collected with the order totals, so items, orders and reviews are each shuffled by order only once.
    """
    orders = market.orders.groupBy("order_id").agg(
        count("*").alias("order_copies"),
        count_if(is_standing()).alias("standing_copies"),
        bool_or(is_delivered()).alias("delivered"),
        bool_or(is_canceled()).alias("canceled"),
    )
    has_review_skew = not find_high_fanout_keys(market.reviews, "order_id").isEmpty()
    review_id_aggs = (
        [] if has_review_skew else [collect_set("review_id").alias("review_ids")]
    )
    order_facts = orders.join(
        review_totals(market.reviews, lone_reviews(market), *review_id_aggs),
        "order_id",
        "left",
    )
    seller_orders = join_order_totals(
        market,
        item_totals(gathered(market, market.items), "seller_id"),
        order_facts,
        "left",
    )
    non_canceled_count = col("standing_copies")
    metric_exprs = {
        "qty_orders": col("order_copies").isNotNull().cast("long"),
        "delivered_orders": col("delivered").cast("long"),
        "canceled_orders": col("canceled").cast("long"),
        "prices": col("price_sum") * price_weight,
        "priced": col("priced_rows") * price_weight,
        "scores": col("score_sum") * score_weight,
        "scored": col("scored_rows") * score_weight,
        "lone": col("lone_reviews"),
        "sold": when(
            non_canceled_count > 0,
            col("price_sum") * (non_canceled_count * sold_weight),
        ),
    }
    totals = (
        _aggregate_with_skewed_orders(seller_orders, metric_exprs, market.reviews)
        if has_review_skew
        else _aggregate_with_review_ids(seller_orders, metric_exprs)
    )
    averages = {
        "avg_item_sold_price": ratio("prices", "priced"),
        "avg_review_score": ratio("scores", "scored"),
    }
    review_counts = {"qty_reviews": zero_if_null("qty_reviews") + zero_if_null("lone")}
    return totals.withColumns(averages | review_counts).join(
        _count_distinct_products(market), "seller_id"
    )


def _aggregate_with_review_ids(
    seller_orders: DataFrame, metric_exprs: dict[str, Column]
) -> DataFrame:
    """Sum each metric and count distinct reviews per seller.

    Only the first exploded row of each order-seller pair is summed, to avoid double counting.
    """
    is_first = coalesce("pos", lit(0)) == 0
    return (
        seller_orders.select("*", posexplode_outer("review_ids"))
        .groupBy("seller_id")
        .agg(
            count_distinct("col").alias("qty_reviews"),
            *(
                F.sum(when(is_first, expr)).alias(name)
                for name, expr in metric_exprs.items()
            ),
        )
    )


def _aggregate_with_skewed_orders(
    seller_orders: DataFrame, metric_exprs: dict[str, Column], reviews: DataFrame
) -> DataFrame:
    """Sum each metric and count distinct reviews per seller, without joining a skewed order's reviews to its sellers.

    `seller_orders` is materialized because both aggregations read it.
    """
    seller_orders = materialize(seller_orders)
    review_counts = count_reachable_targets(
        seller_orders.dropna(subset="order_copies"),
        reviews,
        "seller_id",
        "order_id",
        "review_id",
    )
    totals = seller_orders.groupBy("seller_id").agg(
        *(F.sum(expr).alias(name) for name, expr in metric_exprs.items())
    )
    return totals.join(
        review_counts.withColumnRenamed("reached", "qty_reviews"), "seller_id", "left"
    )


def _count_distinct_products(market: Market) -> DataFrame:
    """Count distinct products sold per seller.

    Referencing `item_count` keeps this shuffle identical to the one in `category_counts`, so Spark reuses the exchange.
    """
    sold_product_id = when(col("item_count") > 0, col("product_id"))
    return (
        product_counts(market.items)
        .groupBy("seller_id")
        .agg(count(sold_product_id).alias("qty_distinct_items_sold"))
    )


def _build_scorecard(
    sellers: DataFrame, metrics: DataFrame, categories: DataFrame, sold_amount: Column
) -> DataFrame:
    def count_or_zero(name: str) -> Column:
        return zero_if_null(name).alias(name)

    return (
        sellers.join(metrics, "seller_id", "left")
        .join(categories, "seller_id", "left")
        .select(
            *_SELLER_COLUMNS,
            count_or_zero("qty_orders"),
            count_or_zero("delivered_orders"),
            count_or_zero("canceled_orders"),
            count_or_zero("qty_distinct_items_sold"),
            "avg_item_sold_price",
            count_or_zero("qty_reviews"),
            "avg_review_score",
            "most_sold_category",
            sold_amount.cast(MONEY_TOTAL_TYPE).alias("seller_sold_amount"),
        )
    )
