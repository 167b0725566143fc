"""Data quality checks on the source tables, to detect a bad export before it reaches the analytical tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    explode,
    isnotnull,
    lead,
    lit,
    lower,
    percentile,
    sequence,
    sqrt,
    weekday,
    when,
)

from marketlake.functions.numbers import zero_if_null
from marketlake.functions.status import has_valid_score
from marketlake.functions.text import is_filled
from marketlake.functions.times import as_date
from marketlake.operators.frames import union_all
from marketlake.plans.sales import PURCHASED_AT, dated_orders
from marketlake.quality.checks import (
    AlertHandler,
    Check,
    build_check_report,
    log_failure,
    run_checks,
)
from marketlake.sources.market import read_market
from marketlake.steps import run_in_parallel

# Valid order statuses, in lifecycle order.
STATUSES = (
    "created",
    "approved",
    "processing",
    "invoiced",
    "shipped",
    "delivered",
    "unavailable",
    "canceled",
)


def min_fraction_check(
    name: str, column: str, predicate: Callable[[Column], Column], share: float = 0.99
) -> Check:
    """Build a check that at least `share` of the rows satisfy `predicate`. A null result counts as false."""
    return Check(
        name,
        column,
        lambda col_name: avg(when(predicate(col(col_name)), 1).otherwise(0)),
        share,
        1,
    )


def _address_checks(role: str) -> tuple[Check, ...]:
    return (
        min_fraction_check(
            "zip_has_five_digits",
            f"{role}_zip_code_prefix",
            lambda prefix: prefix.rlike(r"\A[0-9]{5}\z"),
        ),
        min_fraction_check(
            "state_has_two_capitals",
            f"{role}_state",
            lambda state: state.rlike(r"\A[A-Z]{2}\z"),
        ),
    )


SOURCE_CHECKS = {
    "order_headers": (
        min_fraction_check("customer_is_named", "customer_id", is_filled),
        min_fraction_check(
            "status_is_known",
            "order_status",
            lambda status: lower(status).isin(*STATUSES),
        ),
        min_fraction_check("purchase_has_time", PURCHASED_AT, isnotnull),
    ),
    "order_items": (
        min_fraction_check("product_is_named", "product_id", is_filled),
        min_fraction_check("seller_is_named", "seller_id", is_filled),
        min_fraction_check("price_is_positive", "price", lambda price: price > 0),
        min_fraction_check(
            "freight_is_not_negative", "freight_value", lambda freight: freight >= 0
        ),
    ),
    "order_payments": (
        min_fraction_check(
            "value_is_not_negative", "payment_value", lambda value: value >= 0
        ),
        min_fraction_check(
            "has_an_installment",
            "payment_installments",
            lambda installments: installments >= 1,
        ),
    ),
    "order_reviews": (
        min_fraction_check("score_is_on_the_scale", "review_score", has_valid_score),
    ),
    "customers": _address_checks("customer"),
    "sellers": _address_checks("seller"),
    "products": (
        min_fraction_check(
            "category_is_named", "product_category_name", is_filled, share=0.95
        ),
    ),
}


def source_quality_report(
    spark: SparkSession, location: str, alert: AlertHandler = log_failure
) -> DataFrame:
    """Run `SOURCE_CHECKS` in one pass per table. `observed` is the fraction of rows that satisfy the predicate."""
    market = read_market(spark, location)

    def check_table(table: str) -> DataFrame:
        results = run_checks(market.table(table), SOURCE_CHECKS[table], alert)
        return build_check_report(spark, results).select(
            lit(table).alias("table_name"), "*"
        )

    return union_all(run_in_parallel(spark, SOURCE_CHECKS, check_table))


def daily_order_anomalies(
    spark: SparkSession, location: str, weeks: int = 8, deviations: float = 4.0
) -> DataFrame:
    """Find days with anomalous order volume, such as from a promotion or a duplicate or missing export.

    The baseline is the median for the same weekday over the previous `weeks`, including days without orders.
    A day is flagged if its count is over 3/2 or under 2/3 of the baseline and differs from it by more than
    `deviations` times the Poisson noise. The windows hold one row per day, so the date range bounds their size.
    """
    orders = dated_orders(read_market(spark, location))
    day = col("purchase_day")
    count = col("order_count")
    baseline = col("usual_count")
    gap_fill_end = coalesce(
        date_sub(lead("sold_on").over(Window.orderBy("sold_on")), 1), "sold_on"
    )
    lookback_window = (
        Window.partitionBy(weekday(day)).orderBy(day).rowsBetween(-weeks, -1)
    )
    finding = when(2 * count > 3 * baseline, "surge").when(
        3 * count < 2 * baseline, "drop"
    )
    return (
        orders.groupBy(as_date(PURCHASED_AT).alias("sold_on"))
        .agg(F.count("*").alias("orders"))
        .withColumn("until", gap_fill_end)
        .withColumn("purchase_day", explode(sequence("sold_on", "until")))
        .select(
            day,
            zero_if_null(when(day == col("sold_on"), col("orders"))).alias(
                "order_count"
            ),
        )
        .withColumn(
            "usual_count",
            when(
                F.count("*").over(lookback_window) == weeks,
                percentile(count, 0.5).over(lookback_window),
            ),
        )
        .withColumn(
            "finding",
            when(F.abs(count - baseline) > deviations * sqrt(baseline + 1), finding),
        )
        .dropna(subset="finding")
    )
