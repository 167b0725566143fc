"""Order status history (SCD Type 2) and the latest review per order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc_nulls_last, lower, struct

from marketlake.operators.frames import union_all
from marketlake.operators.ranking import max_row_per_key
from marketlake.operators.running import (
    WindowEvaluator,
    group_count,
    apply_per_group,
    previous_non_null,
    running_count,
)
from marketlake.plans.order_changes import UPDATE_ORDER
from marketlake.sources.database import open_database
from marketlake.sources.market import Market, read_market
from marketlake.sources.schemas import ORDER_REVIEWS

# Sort key for an order's reviews: the row with the highest key is the latest.
REVIEW_ORDER = [
    "review_answer_timestamp",
    "review_creation_date",
    "review_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
]


def status_periods(market: Market) -> DataFrame:
    """Return one row per period in which an order's status was unchanged, ignoring case.

    The base order record comes first, with a null `valid_from`; its updates follow, sorted by `UPDATE_ORDER`.
    """
    status = lower("order_status").alias("order_status")
    states = union_all(
        [
            market.orders.select("order_id", status),
            market.updates.select("order_id", status, *UPDATE_ORDER).distinct(),
        ]
    )
    return apply_per_group(states, ["order_id"], _build_status_periods)


def _build_status_periods(states: DataFrame, running: WindowEvaluator) -> DataFrame:
    lagged = running(
        states, UPDATE_ORDER, before=previous_non_null(struct("order_status"))
    )
    changes = lagged.filter(
        col("before").isNull()
        | ~col("before.order_status").eqNullSafe(col("order_status"))
    )
    ranked_changes = running(
        changes.drop("before"),
        [desc_nulls_last(name) for name in UPDATE_ORDER],
        age=running_count(),
        versions=group_count(),
        valid_to=previous_non_null("exported_at"),
    )
    return ranked_changes.select(
        "order_id",
        (col("versions") - col("age") + 1).cast("int").alias("version_no"),
        "order_status",
        col("exported_at").alias("valid_from"),
        "valid_to",
        (col("age") == 1).alias("is_current"),
    )


def order_status_history(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Write and return each order's status history with validity periods."""
    return open_database(spark, lake).write(
        "order_status_history", status_periods(read_market(spark, location))
    )


def reviews_latest_per_order(spark: SparkSession, location: str) -> DataFrame:
    """Return each order's latest review and review row count; safe to join without fan-out."""
    reviews = read_market(spark, location).reviews
    review_counts = reviews.groupBy("order_id").agg(count("*").alias("review_rows"))
    latest_reviews = max_row_per_key(reviews, ["order_id"], REVIEW_ORDER)
    return latest_reviews.join(review_counts, "order_id").select(
        *ORDER_REVIEWS.names, "review_rows"
    )
