"""Paid orders: one row per order, seller and payment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from marketlake.functions.numbers import total
from marketlake.functions.status import is_standing
from marketlake.operators.joins import join_group_aggregates
from marketlake.plans.by_order import distinct_items, distinct_payments, gathered
from marketlake.plans.order_buckets import (
    sellers_with_match_marker,
    orders_with_customers,
)
from marketlake.plans.sales import with_customer
from marketlake.sources.market import Market
from marketlake.sources.schemas import CUSTOMERS, ORDERS, SELLERS, TIME

COLUMNS = [
    "order_id",
    *(field.name for field in ORDERS if field.dataType == TIME),
    *SELLERS.names,
    *CUSTOMERS.names[1:],
    "products_on_order",
    "distinct_products_on_order",
    "itens_price",
    "order_freight_value",
    "payment_installments",
    "payment_sequential",
    "payment_type",
    "payment_value",
]


def order_seller_rollup(items: DataFrame) -> DataFrame:
    """Aggregate units, distinct products, price and freight per order and seller."""
    return items.groupBy("order_id", "seller_id").agg(
        count("product_id").alias("products_on_order"),
        count_distinct("product_id").alias("distinct_products_on_order"),
        total("price").alias("itens_price"),
        total("freight_value").alias("order_freight_value"),
    )


def paid_orders(market: Market) -> DataFrame:
    """Build the classic table of orders with a payment, regardless of status and without deduplication.

    `order_id` and `seller_id` come from the matched order and seller, so each is null when
    the item's foreign key has no match.
    """
    orders = orders_with_customers(market).withColumn("known_order", col("order_id"))
    return (
        join_seller_payments(market, gathered(market, market.items), market.payments)
        .join(orders, "order_id", "left")
        .join(sellers_with_match_marker(market), "seller_id", "left")
        .withColumns({"order_id": col("known_order"), "seller_id": col("known_seller")})
        .select(COLUMNS)
    )


def paid_orders_strict(market: Market) -> DataFrame:
    """Build the table of paid, non-canceled orders from deduplicated items and payments."""
    items = distinct_items(market, "seller_id", "product_id", "price", "freight_value")
    payments = distinct_payments(
        market, "payment_type", "payment_installments", "payment_value"
    )
    return (
        join_seller_payments(market, items, payments)
        .join(with_customer(market.orders.filter(is_standing()), market), "order_id")
        .join(market.sellers, "seller_id", "left")
        .select(COLUMNS)
    )


def join_seller_payments(
    market: Market, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Join each order's per-seller totals to all of its payments."""
    if market.has_hot_order("order_payments"):
        return join_group_aggregates(
            payments, order_seller_rollup(items), "order_id", "inner"
        )
    return order_seller_rollup(items).join(payments, "order_id")
