"""Customer reports. A person is identified by `customer_unique_id` and may have multiple accounts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    lit,
    month,
    product,
    row_number,
    when,
    year,
)

from marketlake.functions.numbers import ratio
from marketlake.functions.text import is_filled, null_if_empty
from marketlake.functions.times import calendar_days, as_date, month_start
from marketlake.operators.components import connected_components
from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import materialize
from marketlake.operators.ranking import top_per_key
from marketlake.operators.running import (
    group_count,
    group_sum,
    previous_non_null,
    running_count,
    running_min,
    running_sum,
    with_window_measures,
)
from marketlake.plans.customer_experience import customer_experience
from marketlake.plans.sales import (
    PERSON_ID,
    PURCHASED_AT,
    compute_buyer_rfm,
    non_canceled_orders,
    with_person,
)
from marketlake.sources.market import read_market


def top_customers_by_orders(
    spark: SparkSession, location: str, top: int = 100
) -> DataFrame:
    """Return the accounts with the most orders in the classic customer table, breaking ties by ID."""
    sort_order = [desc("qty_orders"), asc("customer_id")]
    top_customers = (
        customer_experience(read_market(spark, location))
        .orderBy(*sort_order)
        .limit(top)
    )
    rank = row_number().over(Window.orderBy(*sort_order)).alias("place")
    return top_customers.select(
        rank, "customer_id", "qty_orders", "last_order_date", "ltv"
    )


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by each person's first order month."""
    market = read_market(spark, location)
    orders = with_person(non_canceled_orders(market), market)
    # One row per person and month, so the number of months bounds each window partition.
    active_months = orders.select(
        PERSON_ID, month_start(PURCHASED_AT).alias("month")
    ).distinct()
    cohort_size = F.max("active_people").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(PERSON_ID))
        )
        .groupBy(
            "cohort_month",
            (_month_index("month") - _month_index("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("active_people"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", ratio("active_people", "cohort_size"))
    )


def _month_index(date_col: str) -> Column:
    return year(date_col) * 12 + month(date_col)


def customer_rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each buyer's recency, frequency and spend from 1 to 5, by the fraction of buyers ranked strictly lower.

    Each score has at most four quintile cutoffs. These twelve cutoffs are computed from counts per value,
    which avoids sorting the buyers.
    """
    buyers = compute_buyer_rfm(read_market(spark, location))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("spend"),
    }
    value_counts = (
        buyers.select(
            *(
                metric.cast("decimal(22,2)").alias(name)
                for name, metric in metrics.items()
            )
        )
        .unpivot([], list(metrics), "score_name", "merit")
        .groupBy("score_name", "merit")
        .agg(count("*").alias("people"))
    )
    cumulative_counts = with_window_measures(
        value_counts,
        ["score_name"],
        ["merit"],
        so_far=running_sum("people"),
        everyone=group_sum("people"),
    )
    quintile = call_function(
        "div", 5 * (col("so_far") - col("people")), col("everyone")
    )
    cutoffs = (
        cumulative_counts.groupBy("score_name", quintile.alias("fifths"))
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidate_scores = [
            when(metrics[name] >= row.merit, row.fifths + 1)
            for row in cutoffs
            if row.score_name == name
        ]
        return greatest(lit(1), lit(1), *candidate_scores).alias(name)

    return buyers.select("*", *map(compute_score, metrics))


def repeat_purchase_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Number each person's orders chronologically and compute the days since their previous and first orders."""
    market = read_market(spark, location)
    sequenced_orders = with_window_measures(
        with_person(non_canceled_orders(market), market).select(
            "order_id", PERSON_ID, PURCHASED_AT
        ),
        [PERSON_ID],
        [PURCHASED_AT, "order_id"],
        order_no=running_count(),
        orders=group_count(),
        previous_order_id=previous_non_null("order_id"),
        previous_time=previous_non_null(PURCHASED_AT),
        first_time=running_min(PURCHASED_AT),
    )
    return sequenced_orders.select(
        "order_id",
        PERSON_ID,
        "order_no",
        "previous_order_id",
        calendar_days("previous_time", PURCHASED_AT).alias("gap_days"),
        calendar_days("first_time", PURCHASED_AT).alias("days_since_first"),
        (col("order_no") == col("orders")).alias("is_latest"),
    )


def repeat_purchase_survival(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the cumulative repeat purchase rate by days since first purchase.

    Recent buyers have had little time to return, so a naive rate would be biased low. This uses the
    Kaplan-Meier estimator: a person is `at_risk` only until they return or the data ends (`censored`).
    """
    market = read_market(spark, location)
    orders = with_person(non_canceled_orders(market), market)
    purchase_days = materialize(
        orders.select(PERSON_ID, as_date(PURCHASED_AT).alias("day")).distinct()
    )
    observation_end = purchase_days.agg(F.max("day")).scalar()
    duration_counts = (
        top_per_key(purchase_days, [PERSON_ID], ["day"], 2)
        .groupBy(PERSON_ID)
        .agg(
            F.min("day").alias("first"),
            F.max(when(col("place") == 2, col("day"))).alias("second"),
        )
        .withColumn("days", datediff(coalesce("second", observation_end), "first"))
        .groupBy("days")
        .agg(
            count("second").alias("returned"),
            count_if(col("second").isNull()).alias("censored"),
        )
    )
    # One row per duration in days, so the date range bounds both unpartitioned windows.
    at_risk = F.sum(col("returned") + col("censored")).over(
        Window.orderBy(desc("days"))
    )
    survival_probability = product(1 - ratio("returned", "at_risk")).over(
        Window.orderBy("days")
    )
    curve = duration_counts.select(
        "days", at_risk.alias("at_risk"), "returned", "censored"
    )
    return curve.withColumn("returned_share", 1 - survival_probability)


def linked_customer_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group accounts into connected components linked by shared person IDs and shared reviews.

    Each person's accounts are first collapsed into one node, their minimum account ID. Each review then
    links its nodes to the smallest one, which needs one edge per person rather than one per pair.
    """
    market = read_market(spark, location)
    accounts = market.customers.select(
        "customer_id", null_if_empty(PERSON_ID).alias(PERSON_ID)
    )
    canonical_accounts = (
        accounts.dropna()
        .groupBy(PERSON_ID)
        .agg(F.min("customer_id").alias("first_account"))
    )
    nodes = materialize(
        join_group_aggregates(accounts, canonical_accounts, PERSON_ID).select(
            "customer_id",
            coalesce("first_account", "customer_id").alias("node"),
            coalesce(col("first_account") == col("customer_id"), lit(False)).alias(
                "stands_for_person"
            ),
        )
    )
    review_authors = materialize(
        market.reviews.filter(is_filled("review_id"))
        .join(market.orders.join(nodes, "customer_id"), "order_id")
        .select("review_id", "node")
    )
    shared_reviews = (
        review_authors.groupBy("review_id")
        .agg(F.min("node").alias("first_node"), F.max("node").alias("last_node"))
        .filter(col("first_node") != col("last_node"))
    )
    components = connected_components(
        join_group_aggregates(review_authors, shared_reviews, "review_id", "inner"),
        "node",
        "first_node",
    )

    members = nodes.join(components, "node", "left").withColumn(
        "group_id", coalesce("component", "node")
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_accounts"),
        count_if("stands_for_person").alias("group_people"),
    )
    return join_group_aggregates(
        members.select("customer_id", "group_id"), group_sizes, "group_id"
    )
