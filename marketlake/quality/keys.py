"""Referential integrity and uniqueness audits for the join keys of the analytical tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, xxhash64

from marketlake.functions.numbers import zero_if_null
from marketlake.operators.frames import union_all
from marketlake.operators.lineage import materialize
from marketlake.plans.by_order import gathered
from marketlake.sources.market import Market, read_market

# Each entry is (child table, key column, parent table).
FOREIGN_KEYS = (
    ("order_items", "order_id", "order_headers"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("order_payments", "order_id", "order_headers"),
    ("order_reviews", "order_id", "order_headers"),
    ("order_headers", "customer_id", "customers"),
)

# The column that identifies a row within an order, per table.
LINE_KEYS = {
    "order_items": "order_item_id",
    "order_payments": "payment_sequential",
    "order_reviews": "review_id",
}


def orphan_key_report(spark: SparkSession, location: str) -> DataFrame:
    """Count null keys, orphaned child rows and unreferenced parent rows for each foreign key."""
    market = read_market(spark, location)
    return union_all(
        _foreign_key_report(market, *foreign_key) for foreign_key in FOREIGN_KEYS
    )


def _foreign_key_report(
    market: Market, child_table: str, key: str, parent_table: str
) -> DataFrame:
    """Audit one foreign key. Counting both sides per key in a single shuffle avoids a join and tolerates skew."""
    combined_keys = union_all(
        [
            market.table(child_table).select(key, lit(1).alias("child")),
            market.table(parent_table).select(key, lit(1).alias("parent")),
        ]
    )
    key_counts = combined_keys.groupBy(key).agg(
        count("child").alias("children"), count("parent").alias("parents")
    )
    child_count = col("children")
    parent_count = col("parents")
    is_null_key = col(key).isNull()
    is_orphan = ~is_null_key & (parent_count == 0)
    return key_counts.agg(
        lit(child_table).alias("child_table"),
        lit(key).alias("key_column"),
        lit(parent_table).alias("parent_table"),
        zero_if_null(F.sum(child_count)).alias("child_rows"),
        zero_if_null(F.sum(when(is_null_key, child_count))).alias("null_keys"),
        zero_if_null(F.sum(when(is_orphan, child_count))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        zero_if_null(F.sum(when(child_count == 0, parent_count))).alias(
            "childless_parents"
        ),
    )


def repeated_key_report(spark: SparkSession, location: str) -> DataFrame:
    """Report duplicate item, payment and review keys, and whether their rows conflict."""
    market = read_market(spark, location)
    return union_all(
        _find_duplicate_keys(market, table, line_key)
        for table, line_key in LINE_KEYS.items()
    )


def _find_duplicate_candidates(rows: DataFrame, *key: str) -> DataFrame:
    """Return rows with a non-unique key hash: all duplicates, plus any hash collisions. Triggers a Spark job.

    Counting hashes takes a few bytes per key, whereas grouping full rows would hold every column in memory.
    """
    hashed_df = rows.withColumn("_key_hash", xxhash64(*key))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_key_hash").count().filter("count > 1").drop("count")
    )
    return hashed_df.join(duplicate_hashes, "_key_hash", "semi").drop("_key_hash")


def _find_duplicate_keys(market: Market, table: str, line_key: str) -> DataFrame:
    candidates = gathered(
        market,
        _find_duplicate_candidates(market.table(table), "order_id", line_key),
        table,
    )
    return (
        candidates.groupBy(*candidates.columns)
        .agg(count("*").alias("identical"))
        .groupBy("order_id", line_key)
        .agg(F.sum("identical").alias("copies"), count("*").alias("versions"))
        .filter(col("copies") > 1)
        .select(
            lit(table).alias("table_name"),
            "order_id",
            col(line_key).cast("string").alias("line_key"),
            "copies",
            "versions",
            (col("versions") > 1).alias("conflicting"),
        )
    )
