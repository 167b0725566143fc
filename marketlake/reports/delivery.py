"""Reports on order fulfillment, delivery times and freight costs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, greatest, when

from marketlake.functions.geo import great_circle_km
from marketlake.functions.numbers import ratio, sum_or_zero
from marketlake.functions.status import is_canceled
from marketlake.functions.text import normalize_state_code
from marketlake.functions.times import (
    calendar_days,
    as_date,
    hours_between,
    month_start,
)
from marketlake.plans.by_order import distinct_items
from marketlake.plans.geography import (
    compute_zip_centroids,
    with_coordinates,
    materialize_zip_centroids,
)
from marketlake.plans.sales import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    delivered_orders,
    non_canceled_orders,
    with_customer,
)
from marketlake.sources.market import read_market


def order_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Return the order count at each funnel step and the mean hours between steps, per purchase month."""

    def mean_hours_between(start_col: str, end_col: str) -> Column:
        return avg(
            when(col(end_col) >= col(start_col), hours_between(start_col, end_col))
        )

    return (
        read_market(spark, location)
        .orders.groupBy(month_start(PURCHASED_AT).alias("purchase_month"))
        .agg(
            count("*").alias("placed"),
            count("order_approved_at").alias("approved"),
            count("order_delivered_carrier_date").alias("shipped"),
            count(DELIVERED_AT).alias("delivered"),
            count_if(is_canceled()).alias("canceled"),
            mean_hours_between(PURCHASED_AT, "order_approved_at").alias(
                "hours_to_approve"
            ),
            mean_hours_between(
                "order_approved_at", "order_delivered_carrier_date"
            ).alias("hours_to_ship"),
            mean_hours_between("order_delivered_carrier_date", DELIVERED_AT).alias(
                "hours_to_deliver"
            ),
        )
    )


def delivery_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Summarize delivery days and late orders per customer state, with the exact median and 90th percentile.

    Orders are pre-aggregated by delivery days, so each window partition has one row per duration, not per order.
    """
    market = read_market(spark, location)
    state_window = Window.partitionBy("customer_state")

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("so_far") >= percent * col("overall"), col("days")))

    return (
        with_customer(delivered_orders(market), market)
        .groupBy(
            normalize_state_code("customer_state").alias("customer_state"),
            calendar_days(PURCHASED_AT, DELIVERED_AT).alias("days"),
        )
        .agg(
            count("*").alias("orders"),
            count_if(calendar_days(ESTIMATED_DELIVERY_AT, DELIVERED_AT) > 0).alias(
                "late"
            ),
        )
        .withColumns(
            {
                "so_far": F.sum("orders").over(state_window.orderBy("days")),
                "overall": F.sum("orders").over(state_window),
            }
        )
        .groupBy("customer_state")
        .agg(
            F.sum("orders").alias("delivered_orders"),
            F.sum("late").alias("late_orders"),
            ratio(F.sum("late"), F.sum("orders")).alias("late_share"),
            ratio(F.sum(col("days") * col("orders")), F.sum("orders")).alias(
                "mean_days"
            ),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )


def open_order_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Return opened and closed order counts and the end-of-day undelivered backlog, per customer state and day."""
    market = read_market(spark, location)
    open_date = as_date(PURCHASED_AT)
    close_date = when(
        col(DELIVERED_AT).isNotNull(), greatest(as_date(DELIVERED_AT), open_date)
    )
    cumulative_window = Window.partitionBy("customer_state").orderBy("calendar_day")
    return (
        with_customer(non_canceled_orders(market), market)
        .select(
            normalize_state_code("customer_state").alias("customer_state"),
            open_date.alias("opens"),
            close_date.alias("closes"),
        )
        .unpivot("customer_state", ["opens", "closes"], "event", "calendar_day")
        .dropna(subset="calendar_day")
        .groupBy("customer_state", "calendar_day")
        .agg(
            count_if(col("event") == "opens").alias("opened"),
            count_if(col("event") == "closes").alias("closed"),
        )
        .withColumn(
            "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
    )


def zip_centroids(spark: SparkSession, location: str) -> DataFrame:
    """Compute a robust centroid for each zip prefix from its noisy geolocation points."""
    return compute_zip_centroids(read_market(spark, location).geolocation)


def freight_by_distance(
    spark: SparkSession, location: str, band_km: int = 250
) -> DataFrame:
    """Compare freight to price by seller-to-customer distance band. Items without coordinates get a null band."""
    market = read_market(spark, location)
    centroids = materialize_zip_centroids(market.geolocation)
    destinations = market.orders.join(
        with_coordinates(market.customers, "customer", centroids), "customer_id"
    )
    return (
        distinct_items(market, "seller_id", "price", "freight_value")
        .join(destinations, "order_id", "left")
        .join(
            with_coordinates(market.sellers, "seller", centroids), "seller_id", "left"
        )
        .withColumn(
            "km",
            great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
        )
        .groupBy((floor(col("km") / band_km) * band_km).cast("int").alias("band_km"))
        .agg(
            count("*").alias("item_count"),
            avg("km").alias("mean_km"),
            sum_or_zero("freight_value").alias("freight"),
            sum_or_zero("price").alias("revenue"),
        )
        .withColumn("freight_ratio", ratio("freight", "revenue"))
    )
