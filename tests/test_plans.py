"""Tests for the analytical tables' physical plans, covering properties that results on small data cannot reveal."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    md5,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
)

from marketlake.jobs.build import ANALYTICAL_TABLES
from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import materialize, materialize_result
from marketlake.operators.skew import SMALL_GROUP_SETTING
from marketlake.plans.by_order import gathered
from marketlake.plans.customer_experience import (
    customer_experience,
    customer_experience_by_person,
)
from marketlake.plans.paid_orders import join_seller_payments
from marketlake.plans.sales import sold_items, orders_with_revenue, non_canceled_orders
from marketlake.plans.seller_scorecard import sellers_performance
from marketlake.reports.reviews import review_score_by_delay
from marketlake.session import DEFAULTS, apply_defaults
from marketlake.sources.market import read_market
from tests.compare import collect_sorted_rows
from tests.conftest import settings
from tests.markets import write_extract

# Plan small data as if it were large: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def capture_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("table", ANALYTICAL_TABLES)
def test_plan_has_no_broadcast_cross_join_expand_python_or_single_partition(
    spark, small, capsys, table
):
    with settings(spark, LARGE_SCALE_CONF):
        plan = capture_plan(ANALYTICAL_TABLES[table](read_market(spark, small)), capsys)
    assert not re.search("Broadcast|Cartesian|Expand|Python|SinglePartition", plan)
    assert "ReadSchema" in plan and "review_comment" not in plan


def test_scorecard_shuffles_items_orders_and_reviews_by_order_id_once_each(
    spark, small, capsys
):
    with settings(spark, LARGE_SCALE_CONF):
        plan = capture_plan(sellers_performance(read_market(spark, small)), capsys)
    assert plan.count("hashpartitioning(order_id") == 3


def test_comment_columns_are_pruned_before_review_deduplication_shuffle(
    spark, small, capsys
):
    for df in (
        review_score_by_delay(spark, small),
        customer_experience_by_person(read_market(spark, small)),
    ):
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", capture_plan(df, capsys))
        assert exchange_inputs and not any(
            "review_comment" in columns for columns in exchange_inputs
        )


def test_materialize_result_deletes_intermediate_tables_and_keeps_result(spark):
    intermediate_dfs = []

    def compute() -> DataFrame:
        intermediate_dfs.append(materialize(spark.range(5)))
        return intermediate_dfs[0].filter("id > 2")

    assert collect_sorted_rows(materialize_result(compute)) == [(3,), (4,)]
    assert not any(
        Path(path.removeprefix("file:")).exists()
        for path in intermediate_dfs[0].inputFiles()
    )


def test_orders_with_revenue_shuffles_each_table_once(spark, small, capsys):
    with settings(spark, LARGE_SCALE_CONF):
        plan = capture_plan(orders_with_revenue(read_market(spark, small)), capsys)
    assert len(re.findall(r"\) Exchange", plan)) == 2


@pytest.mark.parametrize(
    "table, line",
    [("order_items", "order_item_id"), ("order_payments", "payment_sequential")],
)
def test_hot_order_is_split_across_partitions(spark, small, table, line):
    market = read_market(spark, small)
    hot_order_id = (
        non_canceled_orders(market)
        .join(market.items, "order_id", "semi")
        .first()
        .order_id
    )
    row_id = monotonically_increasing_id()
    exploded_df = (
        market.table(table)
        .withColumn(line, explode(sequence(lit(1), lit(12))))
        .coalesce(1)
    )
    skewed_order_id = when(row_id % 3 == 0, hot_order_id).otherwise(col("order_id"))
    skewed_df = exploded_df.withColumns(
        {line: row_id.cast("int"), "order_id": skewed_order_id}
    )
    market = market.replacing(**{table: materialize(skewed_df.repartition(8))})
    with settings(spark, {**LARGE_SCALE_CONF, SMALL_GROUP_SETTING: "1000"}):
        assert market.has_hot_order(table)
        seller_payments_df = join_seller_payments(
            market, gathered(market, market.items), market.payments
        )
        joined_df = (
            sold_items(market, "product_id")
            if table == "order_items"
            else seller_payments_df
        )
        hot_order_df = materialize(
            joined_df.withColumn("task", spark_partition_id())
        ).filter(col("order_id") == hot_order_id)
        partition_counts = [
            count
            for _, count in collect_sorted_rows(hot_order_df.groupBy("task").count())
        ]
    assert max(partition_counts) < sum(partition_counts) / 3


def test_join_group_aggregates_splits_hot_key_across_partitions(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 90_000, 1, 12).select(
        key, md5(col("id").cast("string")).alias("payload")
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join_group_aggregates(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        ).withColumn("task", spark_partition_id())
        partition_counts = collect_sorted_rows(
            materialize(joined_df).groupBy("task").agg(F.count("*"))
        )
    assert max(count for _, count in partition_counts) < 90_000 / 3 / 3


def test_order_with_many_sellers_and_reviews_avoids_join_explosion(spark, tmp_path):
    """Joining the order's items directly to its reviews would produce ten billion rows."""
    size = 100_000
    string_id = col("id").cast("string")
    order_id = lit("o")
    ids_df = spark.range(size)
    location = write_extract(
        tmp_path,
        order_headers=[
            {"order_id": "o", "customer_id": "c", "order_status": "delivered"}
        ],
        customers=[{"customer_id": "c"}],
    )
    market = read_market(spark, location).replacing(
        order_items=ids_df.withColumns(
            {
                "order_id": order_id,
                "seller_id": string_id,
                "product_id": string_id,
                "price": lit(2),
            }
        ),
        order_reviews=ids_df.withColumns(
            {"order_id": order_id, "review_id": string_id, "review_score": lit(4)}
        ),
        sellers=ids_df.withColumns(
            {
                "seller_id": string_id,
                "seller_state": string_id,
                "seller_city": string_id,
            }
        ),
    )
    scorecard_df = (
        sellers_performance(market)
        .groupBy("qty_reviews", "avg_review_score", "seller_sold_amount")
        .count()
    )
    assert collect_sorted_rows(scorecard_df) == [(size, 4, 2 * size, size)]
    assert collect_sorted_rows(
        customer_experience(market).select("qty_reviews", "ltv")
    ) == [(size, 2 * size * size)]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(10)).inputFiles()
    )


def test_apply_defaults_preserves_user_config(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    assert spark.conf.get(key) == DEFAULTS[key]
    with settings(spark, {key: "0"}):
        assert apply_defaults(spark).conf.get(key) == "0"
