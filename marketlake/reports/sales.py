"""Sales reports by period, geography and category.

A sale is a deduplicated item of a non-canceled order with a purchase timestamp. Window functions
here run over months, days or payment types, so their size is bounded by the date range, not the data volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lit,
    lower,
    trim,
    unix_date,
    when,
    year,
)

from marketlake.functions.numbers import MONEY_TOTAL_TYPE, ratio, sum_or_zero
from marketlake.functions.text import folded, null_if_empty
from marketlake.functions.times import as_date, month_start
from marketlake.operators.lineage import materialize
from marketlake.operators.ranking import top_per_key
from marketlake.plans.by_order import distinct_items, distinct_payments, gathered
from marketlake.plans.sales import (
    CATEGORY,
    PURCHASED_AT,
    categorized_products,
    dated_orders,
    sold_items,
    orders_with_revenue,
    non_canceled_orders,
    with_customer,
)
from marketlake.sources.market import KEYS, read_market


def monthly_sales_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize orders, sellers, revenue, average order value and growth for each month with sales."""
    month_window = Window.orderBy("purchase_month")
    is_consecutive_month = lag("purchase_month").over(month_window) == add_months(
        "purchase_month", -1
    )
    market = read_market(spark, location)
    is_order_total = ~col("is_part")
    items = distinct_items(market, "seller_id", "price", "freight_value")
    return (
        _order_subtotals_and_totals(items, "seller_id", "price", "freight_value")
        .join(non_canceled_orders(market), "order_id")
        .groupBy(month_start(PURCHASED_AT).alias("purchase_month"))
        .agg(
            count_if(is_order_total).alias("order_count"),
            F.sum(when(is_order_total, col("items"))).alias("item_count"),
            count_distinct("seller_id").alias("seller_count"),
            sum_or_zero(when(is_order_total, col("price"))).alias("revenue"),
            sum_or_zero(when(is_order_total, col("freight_value"))).alias("freight"),
        )
        .withColumns(
            {
                "avg_order_value": ratio("revenue", "order_count"),
                "growth_factor": when(
                    is_consecutive_month,
                    ratio("revenue", lag("revenue").over(month_window)),
                ),
                "running_revenue": F.sum("revenue")
                .over(month_window)
                .cast(MONEY_TOTAL_TYPE),
            }
        )
    )


def _order_subtotals_and_totals(
    items: DataFrame, dimension: str, *amount_columns: str
) -> DataFrame:
    """Aggregate each order's item count and amounts into subtotals by `dimension` (`is_part`) and one total row.

    Counting these rows gives distinct order counts. Unlike grouping sets, this preserves the input partitioning.
    """
    return (
        items.withColumn("is_part", explode(lit([True, False])))
        .groupBy(
            "order_id", "is_part", when(col("is_part"), col(dimension)).alias(dimension)
        )
        .agg(
            count("*").alias("items"),
            *(F.sum(column).alias(column) for column in amount_columns)
        )
    )


def daily_category_trend(spark: SparkSession, location: str) -> DataFrame:
    """Compute daily revenue per category, trailing 7-day and 28-day totals, and the ratio of their daily averages."""
    market = read_market(spark, location)

    def sum_trailing_revenue(days: int) -> Column:
        window = (
            Window.partitionBy("category")
            .orderBy(unix_date("purchase_day"))
            .rangeBetween(1 - days, 0)
        )
        return F.sum("revenue").over(window).cast(MONEY_TOTAL_TYPE)

    return (
        sold_items(market, "product_id", "price")
        .join(categorized_products(market), "product_id", "left")
        .groupBy(
            col(CATEGORY).alias("category"), as_date(PURCHASED_AT).alias("purchase_day")
        )
        .agg(count("*").alias("item_count"), sum_or_zero("price").alias("revenue"))
        .withColumns(
            {
                "revenue_7d": sum_trailing_revenue(7),
                "revenue_28d": sum_trailing_revenue(28),
            }
        )
        .withColumn("trend", ratio("revenue_7d", "revenue_28d") * (28 / 7))
    )


def sales_cube(spark: SparkSession, location: str) -> DataFrame:
    """Build a sales cube over year, buyer state and category, using English category names where available.

    An order has one year and one state, so distinct order counts are additive across those dimensions. Only
    category needs a second pass over the items; all eight grouping sets are then derived from the aggregates.
    """
    market = read_market(spark, location)
    category_name = coalesce(
        "product_category_name_english", null_if_empty(CATEGORY)
    ).alias("category")
    categories = market.products.join(market.translations, CATEGORY, "left").select(
        "product_id", category_name
    )
    categorized_items = gathered(
        market, market.items.join(categories, "product_id", "left")
    )
    items = categorized_items.select(
        *KEYS["order_items"], "category", "price"
    ).distinct()
    base_aggregates = (
        _order_subtotals_and_totals(items, "category", "price")
        .withColumnRenamed("is_part", "by_category")
        .join(with_customer(non_canceled_orders(market), market), "order_id")
        .groupBy(
            "by_category",
            "category",
            year(as_date(PURCHASED_AT)).alias("purchase_year"),
            "customer_state",
        )
        .agg(
            F.sum("items").alias("items"),
            count("*").alias("orders"),
            F.sum("price").alias("price"),
        )
    )
    base_keys = ["by_category", "category"]
    groupings = [
        [],
        ["purchase_year"],
        ["customer_state"],
        ["purchase_year", "customer_state"],
    ]
    return (
        base_aggregates.groupingSets(
            [base_keys + grouping for grouping in groupings], *base_keys, *groupings[-1]
        )
        .agg(
            _is_grouped_by("purchase_year").alias("by_year"),
            _is_grouped_by("customer_state").alias("by_state"),
            F.sum("items").alias("item_count"),
            F.sum("orders").alias("order_count"),
            sum_or_zero("price").alias("revenue"),
        )
        .select(
            "by_year",
            "by_state",
            "by_category",
            *groupings[-1],
            "category",
            "item_count",
            "order_count",
            "revenue"
        )
    )


def _is_grouped_by(dimension: str) -> Column:
    return F.grouping(dimension) == 0


def category_top_products(
    spark: SparkSession, location: str, top: int = 5
) -> DataFrame:
    """Return the top products by revenue in each category, with their share of category revenue."""
    market = read_market(spark, location)
    product_sales = materialize(
        sold_items(market, "product_id", "price")
        .groupBy("product_id")
        .agg(count("*").alias("item_count"), sum_or_zero("price").alias("revenue"))
        .join(categorized_products(market), "product_id")
    )
    category_totals = product_sales.groupBy(CATEGORY).agg(
        F.sum("revenue").alias("category_revenue")
    )
    top_products = top_per_key(
        product_sales, [CATEGORY], [desc("revenue"), "product_id"], top
    )
    return top_products.join(category_totals, CATEGORY).select(
        CATEGORY,
        "place",
        "product_id",
        "item_count",
        "revenue",
        ratio("revenue", "category_revenue").alias("revenue_share"),
    )


def city_sales_folded(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate orders and revenue by buyer city, normalizing case and accents.

    Sales are pre-aggregated by raw spelling, so each distinct value is normalized only once.
    """
    market = read_market(spark, location)
    return (
        with_customer(orders_with_revenue(market), market)
        .groupBy("customer_state", "customer_city")
        .agg(count("*").alias("orders"), F.sum("revenue").alias("revenue"))
        .withColumns(
            {"state": folded("customer_state"), "city": folded("customer_city")}
        )
        .groupBy("state", "city")
        .agg(
            count_distinct("customer_city").alias("spellings"),
            F.sum("orders").alias("order_count"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def payment_mix(spark: SparkSession, location: str) -> DataFrame:
    """Summarize payment counts, amounts and average installments by purchase month and payment type."""
    market = read_market(spark, location)
    payment_type = coalesce(
        null_if_empty(lower(trim("payment_type"))), lit("unknown")
    ).alias("payment_type")
    installments = col("payment_installments")
    return (
        distinct_payments(
            market, "payment_type", "payment_installments", "payment_value"
        )
        .join(dated_orders(market), "order_id")
        .groupBy(month_start(PURCHASED_AT).alias("purchase_month"), payment_type)
        .agg(
            count("*").alias("payment_count"),
            count_distinct("order_id").alias("order_count"),
            sum_or_zero("payment_value").alias("amount"),
            avg(when(installments >= 1, installments)).alias("avg_installments"),
        )
        .select(
            "purchase_month",
            "payment_type",
            "payment_count",
            "order_count",
            "amount",
            ratio(
                "amount", F.sum("amount").over(Window.partitionBy("purchase_month"))
            ).alias("amount_share"),
            "avg_installments",
        )
    )
