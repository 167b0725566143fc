"""Seller reports. Data can be heavily skewed by seller, so no single task processes all of a seller's rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lag,
    lead,
    struct,
    when,
)

from marketlake.functions.numbers import MONEY_TOTAL_TYPE, ratio, sum_or_zero
from marketlake.functions.times import hours_between, month_start
from marketlake.operators.running import (
    group_sum,
    running_count,
    running_sum,
    with_window_measures,
)
from marketlake.plans.sales import PURCHASED_AT, sold_items, non_canceled_orders
from marketlake.plans.seller_scorecard import (
    category_counts,
    rank_categories,
    sellers_performance,
)
from marketlake.sources.market import read_market


def seller_category_rank(spark: SparkSession, location: str) -> DataFrame:
    """Rank each seller's categories by item row count, with each category's share of the seller's items."""
    market = read_market(spark, location)
    item_share = ratio(
        "item_count", F.sum("item_count").over(Window.partitionBy("seller_id"))
    )
    return rank_categories(category_counts(market.items, market.products)).withColumn(
        "item_share", item_share
    )


def canceled_orders_histogram(
    spark: SparkSession, location: str, width: int = 2
) -> DataFrame:
    """Count the classic scorecard's rows and sellers by canceled orders, in bins of `width` starting at 0."""
    canceled = col("canceled_orders")
    return (
        sellers_performance(read_market(spark, location))
        .groupBy((canceled - canceled % width).alias("bin_start"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("seller_id").alias("seller_count"),
        )
        .select(
            "bin_start",
            (col("bin_start") + width).alias("bin_end"),
            "row_count",
            "seller_count",
        )
    )


def seller_revenue_classes(spark: SparkSession, location: str) -> DataFrame:
    """Rank sellers into ABC classes: A covers the first 80% of cumulative revenue, B the next 15% and C the rest."""
    revenues = (
        sold_items(read_market(spark, location), "seller_id", "price")
        .dropna(subset="seller_id")
        .groupBy("seller_id")
        .agg(sum_or_zero("price").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    ranked = with_window_measures(
        revenues,
        [],
        [desc("revenue"), "seller_id"],
        place=running_count(),
        so_far=running_sum("revenue"),
        overall=group_sum("revenue"),
    )
    scaled_prior_sum = (col("so_far") - col("revenue")).cast(MONEY_TOTAL_TYPE) * 100
    total = col("overall").cast(MONEY_TOTAL_TYPE)
    revenue_class = (
        when(scaled_prior_sum < total * 80, "A")
        .when(scaled_prior_sum < total * 95, "B")
        .otherwise("C")
    )
    return ranked.select(
        "seller_id",
        "place",
        "revenue",
        ratio("so_far", "overall").alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )


def seller_monthly_activity(spark: SparkSession, location: str) -> DataFrame:
    """Count monthly active sellers, broken down into `new`, `retained` and `returned`, along with `lapsed` sellers.

    A seller lapses in the first month without a sale, so active = previous active + new + returned - lapsed.
    Each seller's window partition holds at most one row per month.
    """
    market = read_market(spark, location)
    month = col("month")
    window = Window.partitionBy("seller_id").orderBy("month")
    prev_active = lag(month).over(window)
    next_active = lead(month).over(window)
    next_month = add_months(month, 1)
    status = (
        when(prev_active.isNull(), "new")
        .when(add_months(prev_active, 1) == month, "retained")
        .otherwise("returned")
    )
    lapsed_status = when(~next_active.eqNullSafe(next_month), "lapsed")
    transitions = array(
        struct(month.alias("purchase_month"), status.alias("move")),
        struct(next_month.alias("purchase_month"), lapsed_status.alias("move")),
    )
    last_active = F.max(when(col("active") > 0, col("purchase_month"))).over(
        Window.partitionBy()
    )
    return (
        market.items.dropna(subset="seller_id")
        .join(non_canceled_orders(market), "order_id")
        .select("seller_id", month_start(PURCHASED_AT).alias("month"))
        .distinct()
        .select(transitions.alias("moves"))
        .select(inline("moves"))
        .groupBy("purchase_month")
        .agg(
            count_if(col("move") != "lapsed").alias("active"),
            *(
                count_if(col("move") == label).alias(label)
                for label in ("new", "retained", "returned", "lapsed")
            ),
        )
        .withColumn("last_active", last_active)
        .filter(col("purchase_month") <= col("last_active"))
        .drop("last_active")
    )


def seller_dispatch_delays(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each seller's missed shipping deadlines: frequency, hours late and longest late streak."""
    market = read_market(spark, location)
    shipped_at = col("order_delivered_carrier_date")
    deadline = col("deadline")
    shipments = (
        market.items.dropna(subset=["seller_id", "shipping_limit_date"])
        .groupBy("order_id", "seller_id")
        .agg(F.min("shipping_limit_date").alias("deadline"))
        .join(market.orders.filter(shipped_at.isNotNull()), "order_id")
        .select(
            "seller_id",
            "order_id",
            "deadline",
            when(shipped_at > deadline, hours_between(deadline, shipped_at)).alias(
                "hours_late"
            ),
        )
    )
    # Gaps and islands: consecutive late shipments share the same running count of on-time shipments.
    running_on_time_count = running_sum(col("hours_late").isNull().cast("int"))
    return (
        with_window_measures(
            shipments,
            ["seller_id"],
            ["deadline", "order_id"],
            run=running_on_time_count,
        )
        .groupBy("seller_id", "run")
        .agg(
            count("*").alias("shipments"),
            count("hours_late").alias("late"),
            F.sum("hours_late").alias("hours"),
            F.max("hours_late").alias("worst"),
        )
        .groupBy("seller_id")
        .agg(
            F.sum("shipments").alias("shipments"),
            F.sum("late").alias("late_shipments"),
            ratio(F.sum("late"), F.sum("shipments")).alias("late_share"),
            ratio(F.sum("hours"), F.sum("late")).alias("mean_hours_late"),
            F.max("worst").alias("max_hours_late"),
            F.max("late").alias("longest_late_run"),
        )
    )
