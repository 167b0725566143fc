"""Live tables for order status and payments.

Late data must never be dropped, so these streams have no watermark: Spark keeps the deduplication keys
and running aggregates in its state store, and each micro-batch emits only the keys it updated.
"""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.numbers import amount_charged, sum_or_zero
from marketlake.plans.order_changes import UPDATE_ORDER
from marketlake.sources.database import Database
from marketlake.sources.schemas import ORDER_ITEMS, ORDER_PAYMENTS, ORDER_UPDATES
from marketlake.streaming.feed import Pace, read_parquet_stream
from marketlake.streaming.live_table import LiveTable

ORDER_STATUS = LiveTable("order_status_live", ("order_id",))
PAID_ORDERS = LiveTable(
    "paid_orders_live",
    ("order_id",),
    view="SELECT * FROM {merged} WHERE item_count > 0 AND payment_count > 0",
)


def start_order_status_stream(
    source_path: str, lake: Database, config: Pace = Pace()
) -> StreamingQuery:
    """Upsert each order's latest update into `ORDER_STATUS`. A late, older update is counted but does not change the status."""
    state_columns = ["order_status", "customer_id", "order_delivered_customer_date"]
    updates_df = (
        read_parquet_stream(lake.spark, source_path, ORDER_UPDATES, config)
        .select("order_id", *UPDATE_ORDER, *state_columns)
        .dropDuplicates(["update_id"])
        .groupBy("order_id")
        .agg(
            F.max(struct(*UPDATE_ORDER, *state_columns)).alias("latest"),
            count("*").alias("update_count"),
            F.min("exported_at").alias("first_exported_at"),
        )
        .select(
            "order_id",
            *(
                f"latest.{name}"
                for name in ["update_id", "exported_at", *state_columns]
            ),
            "update_count",
            "first_exported_at",
        )
    )
    return ORDER_STATUS.follow(updates_df, lake, config)


def start_paid_orders_stream(
    items_path: str, payments_path: str, lake: Database, config: Pace = Pace()
) -> StreamingQuery:
    """Maintain `PAID_ORDERS` with the amounts due and paid for each order that has both items and payments.

    The two streams are unioned and aggregated. Unlike a stream-stream join, this keeps one row of totals
    per order and avoids the fan-out of pairing items with payments.
    """
    items = read_parquet_stream(lake.spark, items_path, ORDER_ITEMS, config).select(
        "order_id",
        lit(True).alias("is_item"),
        col("order_item_id").alias("line"),
        amount_charged().alias("amount"),
    )
    payments = read_parquet_stream(
        lake.spark, payments_path, ORDER_PAYMENTS, config
    ).select(
        "order_id",
        lit(False).alias("is_item"),
        col("payment_sequential").alias("line"),
        col("payment_value").alias("amount"),
    )
    is_item = col("is_item")
    amount = col("amount")
    updates_df = (
        items.unionByName(payments)
        .dropDuplicates(["order_id", "is_item", "line"])
        .groupBy("order_id")
        .agg(
            count_if(is_item).alias("item_count"),
            count_if(~is_item).alias("payment_count"),
            sum_or_zero(when(is_item, amount)).alias("amount_due"),
            sum_or_zero(when(~is_item, amount)).alias("amount_paid"),
        )
        .withColumn("paid_in_full", col("amount_paid") >= col("amount_due"))
    )
    return PAID_ORDERS.follow(updates_df, lake, config)
