"""Audits of the published tables for overstated amounts and stale rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, when

from marketlake.functions.numbers import (
    MONEY_TOTAL_TYPE,
    zero_if_null,
    ratio,
    sum_or_zero,
)
from marketlake.functions.status import is_standing
from marketlake.plans.by_order import distinct_items
from marketlake.plans.customer_experience import customer_experience
from marketlake.plans.order_changes import (
    filter_by_accounts,
    find_affected_accounts,
    apply_order_updates,
)
from marketlake.plans.seller_scorecard import sellers_performance
from marketlake.sources.market import Market, read_market

COMPARED_COLUMNS = ("qty_orders", "qty_reviews", "last_order_date", "ltv")


def seller_amount_inflation(spark: SparkSession, location: str) -> DataFrame:
    """Compare each seller's amount on the classic scorecard with their actual sales."""
    market = read_market(spark, location)
    published_sales = (
        sellers_performance(market)
        .groupBy("seller_id")
        .agg(
            count("*").alias("published_rows"),
            sum_or_zero("seller_sold_amount").alias("published_amount"),
        )
    )
    actual_sales = (
        distinct_items(market, "seller_id", "price")
        .join(market.orders.filter(is_standing()), "order_id", "semi")
        .groupBy("seller_id")
        .agg(F.sum("price").alias("sold"))
    )
    true_amount = zero_if_null("sold").cast(MONEY_TOTAL_TYPE)
    return published_sales.join(actual_sales, "seller_id", "left").select(
        "seller_id",
        "published_rows",
        "published_amount",
        true_amount.alias("true_amount"),
        (col("published_amount") - true_amount)
        .cast(MONEY_TOTAL_TYPE)
        .alias("overstated_by"),
        ratio("published_amount", true_amount).alias("inflation"),
    )


def customer_experience_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return old and new values for accounts whose row would change if the order updates were applied.

    Only accounts that own an updated order, before or after the update, are computed.
    """
    market = read_market(spark, location)
    affected_accounts = find_affected_accounts(market.orders, market.updates)

    def compute_metrics(snapshot: Market, prefix: str) -> DataFrame:
        columns = [col(name).alias(f"{prefix}_{name}") for name in COMPARED_COLUMNS]
        return customer_experience(
            filter_by_accounts(snapshot, affected_accounts)
        ).select("customer_id", *columns)

    changed_columns = [
        when(~col(f"old_{name}").eqNullSafe(col(f"new_{name}")), name)
        for name in COMPARED_COLUMNS
    ]
    return (
        compute_metrics(market, "old")
        .join(compute_metrics(apply_order_updates(market), "new"), "customer_id")
        .select(
            "customer_id",
            concat_ws(",", *changed_columns).alias("changed_columns"),
            *(
                f"{prefix}_{name}"
                for name in COMPARED_COLUMNS
                for prefix in ("old", "new")
            ),
        )
        .filter(col("changed_columns") != "")
    )
