"""Reports on review text and the drivers of review scores. Exact duplicate review rows are counted once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from marketlake.functions.numbers import ratio
from marketlake.functions.status import has_low_score, has_valid_score
from marketlake.functions.text import is_filled, words
from marketlake.functions.times import calendar_days
from marketlake.operators.ranking import top_per_key
from marketlake.plans.by_order import distinct_reviews
from marketlake.plans.sales import DELIVERED_AT, ESTIMATED_DELIVERY_AT
from marketlake.sources.market import read_market

MESSAGE = "review_comment_message"


def review_score_by_delay(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate review scores and comment rates by delay, in days past the estimated delivery date."""
    market = read_market(spark, location)
    delay_days = calendar_days(ESTIMATED_DELIVERY_AT, DELIVERED_AT)
    delay_band = (
        when(col(DELIVERED_AT).isNull(), "not_delivered")
        .when(col(ESTIMATED_DELIVERY_AT).isNull(), "no_estimate")
        .when(delay_days <= 0, "on_time")
        .when(delay_days <= 3, "late_1_3")
        .when(delay_days <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )
    has_comment = is_filled(MESSAGE).alias("commented")
    return (
        distinct_reviews(
            market.reviews.filter(has_valid_score()),
            "order_id",
            "review_score",
            has_comment,
        )
        .join(
            market.orders.select("order_id", delay_band.alias("delay_band")), "order_id"
        )
        .groupBy("delay_band")
        .agg(
            count("*").alias("review_count"),
            count_distinct("order_id").alias("order_count"),
            avg("review_score").alias("mean_score"),
            ratio(count_if(has_low_score()), count("*")).alias("low_share"),
            ratio(count_if("commented"), count("*")).alias("comment_share"),
        )
    )


def review_terms(
    spark: SparkSession, location: str, top: int = 30, min_length: int = 4
) -> DataFrame:
    """Return the top terms by document frequency for each score, with the share of messages containing them.

    Every message also emits an empty-string sentinel term, which ranks first and gives the score's message count.
    """
    messages = (
        read_market(spark, location)
        .reviews.filter(has_valid_score() & is_filled(MESSAGE))
        .distinct()
    )
    term_counts = (
        messages.select("review_score", words(MESSAGE, min_length).alias("terms"))
        .select(
            "review_score", explode(array_union("terms", array(lit("")))).alias("term")
        )
        .groupBy("review_score", "term")
        .agg(count("*").alias("review_count"))
    )
    message_count = F.max("review_count").over(Window.partitionBy("review_score"))
    return (
        top_per_key(
            term_counts, ["review_score"], [desc("review_count"), "term"], top + 1
        )
        .select(
            "review_score",
            (col("place") - 1).alias("place"),
            "term",
            "review_count",
            ratio("review_count", message_count).alias("review_share"),
        )
        .filter(col("place") > 0)
    )
