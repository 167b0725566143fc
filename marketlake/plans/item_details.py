"""Order items enriched with order, product, seller and customer attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marketlake.plans.order_buckets import items_with_parents, orders_with_customers
from marketlake.sources.market import Market
from marketlake.sources.schemas import CUSTOMERS, SELLERS

COLUMNS = [
    "order_id",
    "order_item_id",
    "order_status",
    "order_approved_at",
    "shipping_limit_date",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "product_id",
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_height_cm",
    "product_width_cm",
    "product_length_cm",
    "product_weight_g",
    *SELLERS.names,
    *CUSTOMERS.names,
    "price",
    "freight_value",
]


def order_items_detailed(market: Market, *extra: Column) -> DataFrame:
    """Build one denormalized row per item row. `seller_id` and `customer_id` are null when unmatched.

    Customers are joined at the order grain. That side is the widest and is joined last, keeping item
    rows narrow in the earlier shuffles. `extra` may reference any column of the five tables.
    """
    return (
        items_with_parents(market)
        .join(orders_with_customers(market), "order_id", "left")
        .withColumns(
            {"seller_id": col("known_seller"), "customer_id": col("known_customer")}
        )
        .select(*COLUMNS, *extra)
    )
