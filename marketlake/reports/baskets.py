"""Market basket analysis. A basket is the set of products in an order, regardless of order status."""

import math

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    size,
    sort_array,
)

from marketlake.functions.numbers import ratio
from marketlake.operators.baskets import frequent_pairs, with_basket_sizes
from marketlake.operators.centrality import basket_pagerank
from marketlake.operators.lineage import materialize, materialize_with_count
from marketlake.operators.reach import count_reachable_targets
from marketlake.plans.sales import CATEGORY, categorized_products
from marketlake.session import shuffle_partitions
from marketlake.sources.market import Market, read_market


def _materialize_basket_members(market: Market) -> DataFrame:
    basket_items = market.items.select(
        col("order_id").alias("basket"), col("product_id").alias("product")
    )
    return materialize(basket_items.dropna().distinct())


def product_pairs(spark: SparkSession, location: str, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` baskets, with confidence and lift."""
    basket_items = _materialize_basket_members(read_market(spark, location))
    order_counts = basket_items.groupBy("product").agg(count("*").alias("orders"))
    frequent_products = materialize(order_counts.filter(col("orders") >= min_orders))
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    pair_count = col("shared")
    return (
        frequent_pairs(
            basket_items.join(frequent_products, "product", "semi"), min_orders
        )
        .join(frequent_products.withColumnRenamed("orders", "orders_a"), "product")
        .join(
            frequent_products.withColumnsRenamed(
                {"product": "partner", "orders": "orders_b"}
            ),
            "partner",
        )
        .select(
            col("product").alias("product_a"),
            col("partner").alias("product_b"),
            pair_count.alias("pair_orders"),
            "orders_a",
            "orders_b",
            ratio(pair_count, "orders_a").alias("confidence_a_to_b"),
            ratio(pair_count, "orders_b").alias("confidence_b_to_a"),
            (ratio(pair_count, "orders_a") * ratio(basket_count, "orders_b")).alias(
                "lift"
            ),
        )
    )


def product_copurchase_rank(
    spark: SparkSession, location: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph. The scores sum to 1."""
    basket_items = with_basket_sizes(
        _materialize_basket_members(read_market(spark, location))
    )
    reach_counts = count_reachable_targets(
        basket_items,
        basket_items.withColumnRenamed("product", "partner"),
        "product",
        "basket",
        "partner",
    )
    degree = col("reached") - 1
    return (
        basket_pagerank(basket_items, iterations, damping)
        .join(reach_counts, "product")
        .select(
            col("product").alias("product_id"),
            degree.alias("neighbours"),
            "link_weight",
            "score",
        )
    )


def frequent_category_sets(
    spark: SparkSession, location: str, min_orders: int = 3, one_in: int = 1000
) -> DataFrame:
    """Return category itemsets found in at least `min_orders` baskets, with support of at least 1/`one_in`."""
    model, basket_count = _fit_category_fpgrowth(
        read_market(spark, location), min_orders, one_in
    )
    return model.freqItemsets.filter(col("freq") >= min_orders).select(
        _format_itemset("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        ratio("freq", lit(basket_count)).alias("support"),
    )


def category_association_rules(
    spark: SparkSession,
    location: str,
    min_orders: int = 3,
    one_in: int = 1000,
    min_confidence: float = 0.125,
) -> DataFrame:
    """Return category association rules for cross-selling, with confidence of at least `min_confidence`.

    Rules come only from the itemsets of `frequent_category_sets`. A `lift` above 1 indicates positive association.
    """
    model, basket_count = _fit_category_fpgrowth(
        read_market(spark, location), min_orders, one_in, min_confidence
    )
    rules = model.associationRules.select(
        _format_itemset("antecedent").alias("categories"),
        col("consequent")[0].alias("next_category"),
        F.round(col("support") * basket_count).cast("long").alias("order_count"),
        "confidence",
        "lift",
    )
    return rules.filter(col("order_count") >= min_orders)


def _fit_category_fpgrowth(
    market: Market, min_orders: int, one_in: int, min_confidence: float = 1.0
) -> tuple[FPGrowthModel, int]:
    """Fit parallel FP-growth and return the model and basket count. The number of categories bounds basket size."""
    baskets, basket_count = materialize_with_count(
        market.items.join(categorized_products(market), "product_id")
        .groupBy("order_id")
        .agg(collect_set(CATEGORY).alias("items"))
        .select("items")
    )
    min_count = max(min_orders, math.ceil(basket_count / one_in))
    # FP-growth uses ceil(support * basket count); subtract 0.5 so floating-point error cannot raise that threshold.
    min_support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    num_partitions = shuffle_partitions(baskets.sparkSession)
    fp_growth = FPGrowth(
        minSupport=min_support,
        minConfidence=min_confidence,
        numPartitions=num_partitions,
    )
    return fp_growth.fit(baskets), basket_count


def _format_itemset(itemset_col: str) -> Column:
    return array_join(sort_array(itemset_col), "|")
