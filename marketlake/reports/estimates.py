"""Approximate reports based on fixed-size sketches, for datasets too large to aggregate exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from marketlake.functions.numbers import zero_if_null
from marketlake.functions.times import hours_between, month_start
from marketlake.plans.sales import (
    DELIVERED_AT,
    PERSON_ID,
    PURCHASED_AT,
    dated_orders,
    delivered_orders,
    with_person,
)
from marketlake.sources.database import open_database
from marketlake.sources.market import read_market

BUYER_SKETCHES = "buyer_sketches"

# HyperLogLog precision (log2 of the bucket count), with standard errors of about 1.6% and 0.8%.
SELLER_SKETCH_BITS = 12
BUYER_SKETCH_BITS = 14

# Maximum relative rank error for approximate quantiles.
RANK_ERROR = 1 / 1000

# A frequent-items sketch of this size has a count error of at most 3.5 / 16384 of the total rows.
TRACKED_KEYS = 12_000
_MERGE_GROUPS = 256


def _distinct_sketch(column: str, precision: int) -> Column:
    """Build a HyperLogLog sketch. Values are hashed first because the sketch would otherwise skip empty strings."""
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), precision)


def approx_seller_reach(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each seller's distinct orders, products and buyers with a single shuffle of sketches."""
    market = read_market(spark, location)

    def estimate_distinct(column: str) -> Column:
        return zero_if_null(
            hll_sketch_estimate(_distinct_sketch(column, SELLER_SKETCH_BITS))
        )

    return (
        market.items.dropna(subset="seller_id")
        .join(with_person(market.orders, market), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            count("*").alias("item_rows"),
            estimate_distinct("order_id").alias("approx_orders"),
            estimate_distinct("product_id").alias("approx_products"),
            estimate_distinct(PERSON_ID).alias("approx_people"),
        )
    )


def rollup_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up order counts and estimated distinct buyers by month and state, by month, by state and overall."""
    grain = element_at(
        lit(["month_state", "month", "state", "total"]), grouping_id().cast("int") + 1
    )
    return (
        sketches.cube("purchase_month", "customer_state")
        .agg(
            grain.alias("grain"),
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("people")).alias("approx_people"),
        )
        .select(
            "grain", "purchase_month", "customer_state", "order_count", "approx_people"
        )
    )


def approx_buyer_rollups(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Write one buyer sketch per month and state, then compute the rollups from the stored sketches."""
    market = read_market(spark, location)
    sketches = (
        with_person(dated_orders(market), market)
        .groupBy(month_start(PURCHASED_AT).alias("purchase_month"), "customer_state")
        .agg(
            count("*").alias("order_count"),
            _distinct_sketch(PERSON_ID, BUYER_SKETCH_BITS).alias("people"),
        )
    )
    return rollup_buyer_sketches(
        open_database(spark, lake).write(BUYER_SKETCHES, sketches)
    )


def approx_delivery_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery time in hours for each pair of seller state and buyer state."""
    market = read_market(spark, location)
    origins = (
        market.items.join(market.sellers.dropna(subset="seller_state"), "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    deliveries = delivered_orders(market).join(
        market.customers.dropna(subset="customer_state"), "customer_id"
    )
    quantiles = percentile_approx(
        hours_between(PURCHASED_AT, DELIVERED_AT),
        [0.5, 0.9, 0.99],
        round(1 / RANK_ERROR),
    )
    return (
        origins.join(deliveries, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(count("*").alias("order_count"), quantiles.alias("hours"))
        .withColumns(
            {
                name: col("hours")[i]
                for i, name in enumerate(["p50_hours", "p90_hours", "p99_hours"])
            }
        )
        .drop("hours")
    )


def approx_frequent_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find all products and sellers that appear in at least 0.1% of item rows. Keys below 0.05% are never returned.

    Each task builds one sketch per key type. Sketches are merged in two stages so that no single
    task has to merge all of them.
    """
    keys = (
        read_market(spark, location)
        .items.select(
            col("product_id").alias("product"), col("seller_id").alias("seller")
        )
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .unpivot("merge_group", ["product", "seller"], "key_kind", "key_value")
        .dropna(subset="key_value")
    )
    sketches = (
        keys.groupBy("key_kind", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(key_value, {TRACKED_KEYS})").alias("sketch"),
            count("*").alias("rows"),
        )
        .groupBy("key_kind")
        .agg(
            expr(f"approx_top_k_combine(sketch, {TRACKED_KEYS})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    # The threshold is midway between 0.05% and 0.1%, so the margin on each side exceeds the sketch's error bound.
    return (
        sketches.select(
            "key_kind",
            "total_rows",
            inline(expr("approx_top_k_estimate(sketch, 2000)")),
        )
        .filter(col("count") >= 0.00075 * col("total_rows"))
        .select(
            "key_kind",
            col("item").alias("key_value"),
            col("count").alias("approx_rows"),
            "total_rows",
        )
    )
