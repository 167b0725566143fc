"""Build a small, reproducible sample of orders and all their related records."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    lower,
    row_number,
    shiftright,
    xxhash64,
)

from marketlake.operators.frames import union_all
from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import materialize
from marketlake.sources.database import open_database
from marketlake.sources.market import read_market
from marketlake.steps import run_in_parallel

# Hashes are bucketed by their leading bits, so bucket counts locate the sample cutoff without a full sort.
_BUCKET_BITS = 16

_RELATED_TABLES = {
    "order_items": "item_rows",
    "order_payments": "payment_rows",
    "order_reviews": "review_rows",
}


def stratified_sample_orders(orders: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample exactly `share` of each order status (`stratum`), rounded up, and include the `stratum_size`.

    Each order ID is hashed with the seed and the lowest hashes are selected, so the result is independent
    of row order. Only buckets that contain sampled orders are sorted, each separately.
    """
    if not 0 < share <= 1:
        raise ValueError(f"the share must lie above 0 and at most at 1, not {share}")
    fraction = Fraction(share).limit_denominator(1_000_000)
    hashed_orders = orders.withColumns(
        {
            "stratum": lower("order_status"),
            "ticket": xxhash64(lit(seed).cast("long"), "order_id"),
        }
    ).withColumn("bucket", shiftright("ticket", 64 - _BUCKET_BITS))

    stratum_window = Window.partitionBy("stratum")
    stratum_size = F.sum("orders").over(stratum_window)
    sample_size = ceil(
        stratum_size.cast("decimal(18,0)") * fraction.numerator / fraction.denominator
    ).cast("long")
    preceding_count = F.sum("orders").over(stratum_window.orderBy("bucket")) - col(
        "orders"
    )
    selected_buckets = materialize(
        hashed_orders.groupBy("stratum", "bucket")
        .agg(count("*").alias("orders"))
        .select(
            "stratum",
            "bucket",
            stratum_size.alias("stratum_size"),
            (sample_size - preceding_count).alias("open_places"),
        )
        .filter(col("open_places") > 0)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("stratum", "bucket").orderBy("ticket", "order_id")
    )
    return (
        join_group_aggregates(
            hashed_orders, selected_buckets, ["stratum", "bucket"], "inner"
        )
        .withColumn("place", rank_in_bucket)
        .filter(col("place") <= col("open_places"))
        .select(*orders.columns, "stratum", "stratum_size")
    )


def order_sample(
    spark: SparkSession,
    location: str,
    lake: str | None = None,
    share: float = 0.01,
    seed: int = 1,
) -> DataFrame:
    """Write a sample of orders with all their items, payments and reviews to `sample_*` tables.

    Returns the sampled orders with their row counts in each of the three related tables.
    """
    market = read_market(spark, location)
    database = open_database(spark, lake)
    sampled_orders = database.write(
        "sample_orders", stratified_sample_orders(market.orders, share, seed)
    )

    def write_related_table(table: str) -> DataFrame:
        stored_df = database.write(
            f"sample_{table}",
            market.table(table).join(sampled_orders, "order_id", "semi"),
        )
        return stored_df.select("order_id", lit(1).alias(_RELATED_TABLES[table]))

    count_columns = list(_RELATED_TABLES.values())
    related_df = union_all(run_in_parallel(spark, _RELATED_TABLES, write_related_table))
    counts = related_df.groupBy("order_id").agg(
        *(count(name).alias(name) for name in count_columns)
    )
    return (
        sampled_orders.select("order_id", "stratum", "stratum_size")
        .join(counts, "order_id", "left")
        .fillna(0, count_columns)
    )
