"""What the reports mean by a sale and a buyer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from marketlake.functions.numbers import sum_or_zero
from marketlake.functions.status import is_standing
from marketlake.functions.text import is_filled
from marketlake.functions.times import as_date
from marketlake.operators.lineage import materialize
from marketlake.plans.by_order import distinct_items
from marketlake.sources.market import Market

PERSON_ID = "customer_unique_id"
CATEGORY = "product_category_name"
PURCHASED_AT = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"


def dated_orders(market: Market) -> DataFrame:
    return market.orders.filter(col(PURCHASED_AT).isNotNull())


def non_canceled_orders(market: Market) -> DataFrame:
    """Orders with a purchase time and a status that is not a cancellation."""
    return dated_orders(market).filter(is_standing())


def delivered_orders(market: Market) -> DataFrame:
    """Orders of any status that reached the buyer, not before they were bought."""
    return market.orders.filter(col(DELIVERED_AT) >= col(PURCHASED_AT))


def sold_items(market: Market, *item_columns: str) -> DataFrame:
    """The distinct items of standing orders, with their order's columns."""
    return distinct_items(market, *item_columns).join(
        non_canceled_orders(market), "order_id"
    )


def orders_with_revenue(market: Market) -> DataFrame:
    """Standing orders that have items, with their `revenue`."""
    revenue = (
        distinct_items(market, "price")
        .groupBy("order_id")
        .agg(sum_or_zero("price").alias("revenue"))
    )
    return revenue.join(non_canceled_orders(market), "order_id")


def with_customer(orders: DataFrame, market: Market) -> DataFrame:
    """Add the customer's columns, null where the account is unknown."""
    return orders.join(market.customers, "customer_id", "left")


def with_person(orders: DataFrame, market: Market) -> DataFrame:
    """Add the customer's columns, keeping only orders whose account belongs to a known person."""
    return orders.join(
        market.customers.filter(col(PERSON_ID).isNotNull()), "customer_id"
    )


def categorized_products(market: Market) -> DataFrame:
    """Id and category of the products that have one."""
    return market.products.filter(is_filled(CATEGORY)).select("product_id", CATEGORY)


def order_sellers(market: Market) -> DataFrame:
    """Each order with each of its sellers, once."""
    return (
        market.items.filter(col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .distinct()
    )


def compute_buyer_rfm(market: Market) -> DataFrame:
    """Per person with sales: `recency_days`, `order_count` and `spend`. Runs a job when called.

    Recency counts back from the latest purchase of anyone, so that it does not change with the clock.
    """
    buyers = materialize(
        with_person(orders_with_revenue(market), market)
        .groupBy(PERSON_ID)
        .agg(
            F.max(as_date(PURCHASED_AT)).alias("last_day"),
            count("*").alias("order_count"),
            sum_or_zero("revenue").alias("spend"),
        )
    )
    today = lit(buyers.agg(F.max("last_day")).first()[0]).cast("date")
    recency = datediff(today, "last_day").alias("recency_days")
    return buyers.select(PERSON_ID, recency, "order_count", "spend")
