"""Live seller tables. As with the live order tables, late data is never dropped.

Streaming state is used only for deduplication. Each micro-batch of new rows is joined to a column-pruned
snapshot of a large static table, taken when the stream starts. The resulting aggregate deltas are stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, date_sub, explode
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.digests import row_digest
from marketlake.functions.numbers import sum_or_zero
from marketlake.functions.status import has_low_score, has_valid_score
from marketlake.functions.times import as_date, week_of
from marketlake.plans.sales import PURCHASED_AT, non_canceled_orders
from marketlake.sources.database import Database
from marketlake.sources.market import KEYS, Market
from marketlake.sources.schemas import ORDER_ITEMS, ORDER_REVIEWS
from marketlake.streaming.feed import BucketedLookup, Pace, read_parquet_stream
from marketlake.streaming.live_table import LiveTable

# Window length in weeks (windows start on Mondays) and the minimum review count to raise an alert.
ALERT_WEEKS = 4
ALERT_MIN_REVIEWS = 3

_ACTIVE_ALERTS_SQL = f"""
    SELECT seller_id, window_start, review_count, low_count, score_sum / review_count AS mean_score
    FROM {{merged}}
    WHERE review_count >= {ALERT_MIN_REVIEWS} AND 2 * low_count >= review_count
"""

DAILY_SALES = LiveTable(
    "seller_daily_sales", ("seller_id", "purchase_day"), adds_up=True
)
REVIEW_ALERTS = LiveTable(
    "seller_review_alerts",
    ("seller_id", "window_start"),
    adds_up=True,
    view=_ACTIVE_ALERTS_SQL,
)


def start_daily_sales_stream(
    input_path: str, market: Market, lake: Database, config: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that maintains each seller's units, revenue and freight per purchase day in `DAILY_SALES`.

    Items are read from `input_path` and deduplicated. They are joined to a snapshot of the orders in `market`
    taken when the stream starts, so orders must be loaded before their items arrive.
    """
    purchase_day_lookup = BucketedLookup(
        non_canceled_orders(market).select(
            "order_id", as_date(PURCHASED_AT).alias("purchase_day")
        ),
        "order_id",
    )

    def compute_sales_deltas(items: DataFrame) -> DataFrame:
        return (
            purchase_day_lookup.join(items)
            .groupBy(*DAILY_SALES.key)
            .agg(
                count("*").alias("item_count"),
                sum_or_zero("price").alias("revenue"),
                sum_or_zero("freight_value").alias("freight"),
            )
        )

    new_items = (
        read_parquet_stream(lake.spark, input_path, ORDER_ITEMS, config)
        .dropna(subset="seller_id")
        .select(*KEYS["order_items"], "seller_id", "price", "freight_value")
        .dropDuplicates(KEYS["order_items"])
    )
    return DAILY_SALES.follow(new_items, lake, config, compute_sales_deltas)


def start_review_alerts_stream(
    input_path: str, market: Market, lake: Database, config: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that maintains `REVIEW_ALERTS`: windows where at least half of a seller's reviews score 1 or 2.

    A late review can retract an alert. Reviews are pre-aggregated by order and window before the join to
    sellers, which avoids a many-to-many join on orders with many reviews and sellers.
    """
    window_starts = array(
        *(date_sub("monday", 7 * weeks_back) for weeks_back in range(ALERT_WEEKS))
    )
    seller_lookup = BucketedLookup(
        market.items.select("order_id", "seller_id").dropna().distinct(), "order_id"
    )

    def compute_review_deltas(reviews: DataFrame) -> DataFrame:
        order_window_totals = (
            reviews.withColumn("window_start", explode(window_starts))
            .groupBy("order_id", "window_start")
            .agg(
                count("*").alias("review_count"),
                count_if(has_low_score()).alias("low_count"),
                F.sum("review_score").alias("score_sum"),
            )
        )
        return (
            seller_lookup.join(order_window_totals)
            .groupBy(*REVIEW_ALERTS.key)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("review_count", "low_count", "score_sum")
                )
            )
        )

    # Deduplicate on a row digest to keep the review comments out of the state store.
    digest = row_digest(*ORDER_REVIEWS.names)
    answered_at = col("review_answer_timestamp")
    new_reviews = (
        read_parquet_stream(lake.spark, input_path, ORDER_REVIEWS, config)
        .filter(has_valid_score() & answered_at.isNotNull())
        .select(
            digest.alias("digest"),
            "order_id",
            "review_score",
            week_of(answered_at).alias("monday"),
        )
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    return REVIEW_ALERTS.follow(new_reviews, lake, config, compute_review_deltas)
