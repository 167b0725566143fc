"""Order-level and item-level audits of timestamps, payments and prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from marketlake.functions.numbers import MONEY_TOTAL_TYPE, amount_charged, sum_or_zero
from marketlake.functions.status import is_canceled, is_delivered
from marketlake.functions.times import seconds_between
from marketlake.operators.frames import union_all
from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.medians import median_per_group
from marketlake.plans.by_order import distinct_items, distinct_payments
from marketlake.plans.sales import DELIVERED_AT, PURCHASED_AT
from marketlake.sources.market import read_market


def order_timeline_violations(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per order and violated rule on timestamp presence, ordering or consistency with status."""

    def build_rule(name: str, is_violated: Column, gap: Column | None = None) -> Column:
        gap = lit(None).cast("double") if gap is None else gap
        return struct(
            lit(name).alias("rule_name"),
            is_violated.alias("broken"),
            gap.alias("gap_seconds"),
        )

    def build_ordering_rule(name: str, step_col: str, previous_col: str) -> Column:
        return build_rule(
            name,
            col(step_col) < col(previous_col),
            seconds_between(step_col, previous_col),
        )

    rules = array(
        build_ordering_rule(
            "approval_before_purchase", "order_approved_at", PURCHASED_AT
        ),
        build_ordering_rule(
            "carrier_before_approval",
            "order_delivered_carrier_date",
            "order_approved_at",
        ),
        build_ordering_rule(
            "delivery_before_carrier", DELIVERED_AT, "order_delivered_carrier_date"
        ),
        build_rule("no_purchase_time", col(PURCHASED_AT).isNull()),
        build_rule(
            "delivered_without_date", is_delivered() & col(DELIVERED_AT).isNull()
        ),
        build_rule(
            "canceled_but_delivered", is_canceled() & col(DELIVERED_AT).isNotNull()
        ),
    )
    return (
        read_market(spark, location)
        .orders.select("order_id", "order_status", inline(rules))
        .filter("broken")
        .select("order_id", "rule_name", "order_status", "gap_seconds")
    )


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Return orders whose payments do not match the price and freight of their items to the cent."""
    market = read_market(spark, location)
    charges = distinct_items(market, "price", "freight_value").select(
        "order_id", amount_charged().alias("due")
    )
    payments = distinct_payments(market, "payment_value")
    difference = col("amount_paid") - col("amount_due")
    finding = (
        when(col("payments") == 0, "no_payment")
        .when(col("items") == 0, "no_items")
        .when(difference < 0, "underpaid")
        .when(difference > 0, "overpaid")
    )
    return (
        union_all([charges, payments])
        .groupBy("order_id")
        .agg(
            count("due").alias("items"),
            count("payment_sequential").alias("payments"),
            sum_or_zero("due").alias("amount_due"),
            sum_or_zero("payment_value").alias("amount_paid"),
        )
        .withColumns(
            {"finding": finding, "difference": difference.cast(MONEY_TOTAL_TYPE)}
        )
        .filter(col("finding").isNotNull())
        .join(market.orders, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            "finding",
            "amount_due",
            "amount_paid",
            "difference",
        )
    )


def price_outliers(
    spark: SparkSession, location: str, factor: int = 5, min_items: int = 5
) -> DataFrame:
    """Return items priced above `factor` times or below 1/`factor` of their product's median price.

    Products with fewer than `min_items` priced items, or a non-positive median, have no baseline and are skipped.
    """
    market = read_market(spark, location)
    priced_market = market.replacing(
        order_items=market.items.dropna(subset=["product_id", "price"])
    )
    price, median = col("price"), col("median")
    median_prices = median_per_group(
        distinct_items(priced_market, "product_id", "price"), ["product_id"], "price"
    ).filter((col("value_count") >= min_items) & (median > 0))
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        join_group_aggregates(priced_market.items, median_prices, "product_id", "inner")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            median.cast("double").alias("median_price"),
            direction.alias("direction"),
        )
        .filter(col("direction").isNotNull())
        .distinct()
    )
