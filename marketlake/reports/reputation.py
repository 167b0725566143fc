"""Point-in-time seller review scores, as of each purchase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    inline,
    lit,
    make_dt_interval,
    struct,
    when,
)

from marketlake.functions.numbers import zero_if_null, ratio
from marketlake.functions.status import has_valid_score
from marketlake.operators.frames import union_all
from marketlake.operators.lineage import materialize_with_count
from marketlake.operators.reach import find_high_fanout_keys, select_excluded_keys
from marketlake.operators.running import running_max, running_sum, with_window_measures
from marketlake.plans.by_order import distinct_reviews
from marketlake.plans.sales import PURCHASED_AT, dated_orders, order_sellers
from marketlake.sources.market import read_market

ANSWERED_AT = "review_answer_timestamp"


def seller_score_at_purchase(
    spark: SparkSession, location: str, days: int = 90
) -> DataFrame:
    """For each order and seller, aggregate the seller's reviews from the `days` days strictly before the purchase.

    A review counts for every seller in its order. To limit join fan-out, the reviews of a seller's highest
    fan-out order are not replicated per seller: they are aggregated by order and added to the seller's totals.
    """
    market = read_market(spark, location)
    sellers = order_sellers(market)
    purchases = sellers.join(dated_orders(market), "order_id").select(
        "order_id", "seller_id", PURCHASED_AT
    )
    valid_reviews = market.reviews.filter(has_valid_score()).dropna(subset=ANSWERED_AT)
    reviews = distinct_reviews(valid_reviews, "order_id", "review_score", ANSWERED_AT)

    high_fanout_orders, high_fanout_count = materialize_with_count(
        find_high_fanout_keys(valid_reviews, "order_id")
    )
    if high_fanout_count:
        excluded_keys = select_excluded_keys(
            sellers, high_fanout_orders, "seller_id", "order_id"
        ).drop("size")
        seller_reviews = reviews.join(
            sellers.join(excluded_keys, sellers.columns, "anti"), "order_id"
        )
        fanout_reviews = reviews.join(
            high_fanout_orders, "order_id", "semi"
        ).withColumnRenamed("order_id", "crowd")
        fanout_purchases = purchases.join(
            excluded_keys.withColumnRenamed("order_id", "crowd"), "seller_id"
        )
        totals = (
            _trailing_review_totals(purchases, seller_reviews, "seller_id", days)
            .union(
                _trailing_review_totals(fanout_purchases, fanout_reviews, "crowd", days)
            )
            .groupBy("order_id", "seller_id")
            .agg(
                F.sum("recent").alias("recent"),
                F.sum("scores").alias("scores"),
                F.max("latest").alias("latest"),
            )
        )
    else:
        totals = _trailing_review_totals(
            purchases, reviews.join(sellers, "order_id"), "seller_id", days
        )
    return totals.select(
        "order_id",
        "seller_id",
        zero_if_null("recent").alias("recent_reviews"),
        ratio("scores", "recent").alias("recent_score"),
        when(col("recent") > 0, col("latest")).alias("last_review_at"),
    )


def _trailing_review_totals(
    purchases: DataFrame, reviews: DataFrame, partition_key: str, days: int
) -> DataFrame:
    """Return each purchase's trailing review count (`recent`), score sum (`scores`) and last answer time (`latest`).

    To avoid a range join, each review emits an entry event when it is answered and an offsetting
    expiry event `days` days later. Each purchase reads the running totals and sorts before any
    event with the same timestamp.
    """
    answered_at = col(ANSWERED_AT)
    review_count = col("reviews")
    score = col("score")
    entry_event = struct(
        answered_at.alias("time"), review_count, score, answered_at.alias("answered")
    )
    expiry_event = struct(
        (answered_at + make_dt_interval(lit(days))).alias("time"),
        (-review_count).alias("reviews"),
        (-score).alias("score"),
        lit(None).cast("timestamp_ntz").alias("answered"),
    )
    events = (
        reviews.groupBy(partition_key, answered_at)
        .agg(count("*").alias("reviews"), F.sum("review_score").alias("score"))
        .select(partition_key, inline(array(entry_event, expiry_event)))
    )
    running_totals = with_window_measures(
        union_all([purchases.withColumnRenamed(PURCHASED_AT, "time"), events]),
        [partition_key],
        ["time", asc_nulls_last("order_id"), "seller_id"],
        recent=running_sum("reviews"),
        scores=running_sum("score"),
        latest=running_max("answered"),
    )
    return running_totals.dropna(subset="order_id").select(
        "order_id", "seller_id", "recent", "scores", "latest"
    )
