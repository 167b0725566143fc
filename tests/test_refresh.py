"""Tests that incremental jobs match a full rebuild regardless of how updates are batched or replayed."""

from pathlib import Path

from pyspark.sql.functions import col, count, lit, to_date, xxhash64

from marketlake.functions.times import timestamp_literal
from marketlake.jobs import monthly, refresh
from marketlake.jobs.build import ANALYTICAL_TABLES, build_tables
from marketlake.jobs.load import load_tables
from marketlake.jobs.sample import stratified_sample_orders, order_sample
from marketlake.operators.frames import create_local_df
from marketlake.plans.order_changes import latest_updates
from marketlake.sources.database import partition_value
from marketlake.sources.landing import open_extract_landing_zone
from marketlake.sources.market import Market, read_market
from marketlake.sources.schemas import ORDER_UPDATES, ORDERS
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    query_rows,
)
from tests.markets import parse_timestamp


def test_merge_handles_out_of_order_and_replayed_batches(spark, awkward, lake):
    market = read_market(spark, awkward)
    lake.write("orders", market.orders)
    for export_date in ("2024-02-01", "2023-12-31", "2024-01-01", "2023-12-31"):
        monthly.merge_orders(
            lake, market.updates.filter(to_date("exported_at") == export_date)
        )
    assert_matches_sql(lake.read("orders"), awkward, "{{updated_orders}}")
    assert_matches_sql(
        monthly.orders_upsert(spark, awkward, lake.root), awkward, "{{orders_upsert}}"
    )


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, lake):
    def make_order(order_id: str, month: str) -> tuple:
        return (
            order_id,
            "c",
            "created",
            parse_timestamp(f"2023-{month}-01"),
            None,
            None,
            None,
            None,
        )

    orders = [
        make_order("stays", "01"),
        make_order("moves", "02"),
        make_order("neighbour", "02"),
    ]
    lake.write("orders", create_local_df(spark, orders, ORDERS.toDDL()))
    monthly.merge_orders(lake, create_local_df(spark, [], ORDER_UPDATES.toDDL()))
    partitions_before = set(lake.folders("orders"))
    updates_df = create_local_df(
        spark,
        [(1, parse_timestamp("2024-01-01"), *make_order("moves", "03"))],
        ORDER_UPDATES.toDDL(),
    )
    for _ in range(2):
        monthly.merge_orders(lake, updates_df)
        assert lake.version_number("orders") == 3
    assert set(collect_sorted_rows(lake.read("orders"))) == {
        orders[0],
        orders[2],
        make_order("moves", "03"),
    }
    assert [
        partition_value(folder)
        for folder in partitions_before & set(lake.folders("orders"))
    ] == ["2023-01"]


def test_merge_and_refresh_with_duplicate_keys_match_full_rebuild(spark, awkward, lake):
    load_tables(open_extract_landing_zone(spark, awkward), lake)
    build_tables(Market.of_lake(lake), lake)
    key_counts_df = lake.read("orders").groupBy("order_id").count()
    updates_df = lake.write(
        "order_updates", read_market(spark, awkward).updates.filter("update_id % 4 = 0")
    )
    assert (
        not key_counts_df.filter("count > 1")
        .join(updates_df, "order_id", "semi")
        .isEmpty()
    )

    monthly.orders_upsert(spark, lake.root, lake.root)
    refresh.sellers_performance_refresh(spark, lake.root, lake.root)
    refresh.customer_experience_refresh(spark, lake.root, lake.root)
    for table in (refresh.SCORECARD_TABLE, refresh.CUSTOMER_TABLE):
        assert_same_rows(
            collect_sorted_rows(lake.read(table)),
            collect_sorted_rows(ANALYTICAL_TABLES[table](Market.of_lake(lake))),
        )
    assert set(collect_sorted_rows(key_counts_df)) <= set(
        collect_sorted_rows(lake.read("orders").groupBy("order_id").count())
    )
    updated_orders_df = read_market(spark, lake.root).orders.join(
        updates_df, "order_id", "semi"
    )
    assert collect_sorted_rows(updated_orders_df) == collect_sorted_rows(
        latest_updates(updates_df).select(ORDERS.names)
    )


def test_refresh_recomputes_only_affected_sellers(spark, small, lake):
    initial_rows = collect_sorted_rows(
        refresh.sellers_performance_refresh(spark, small, lake.root)
    )
    assert (
        collect_sorted_rows(
            refresh.sellers_performance_refresh(spark, small, lake.root)
        )
        == initial_rows
    )
    lake.write(
        refresh.SCORECARD_TABLE,
        lake.read(refresh.SCORECARD_TABLE).withColumn("seller_city", lit("stale")),
    )
    refreshed_df = refresh.sellers_performance_refresh(spark, small, lake.root)
    is_stale = col("seller_city").eqNullSafe("stale")
    assert collect_sorted_rows(
        refreshed_df.select("refreshed", is_stale).distinct()
    ) == [(False, True), (True, False)]


def test_backfill_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, awkward, lake
):
    market = read_market(spark, awkward)
    monthly.store_items_by_month(lake, market)
    partitions_before = {
        partition_value(folder): folder
        for folder in lake.folders(monthly.ITEMS_BY_MONTH)
    }
    file_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(lake.root.removeprefix("file:")).rglob("*.parquet")
    }
    updates_df = market.orders.filter(
        col("order_purchase_timestamp").cast("string").startswith("2022-09")
    ).withColumns(
        {
            "order_purchase_timestamp": timestamp_literal("2030-01-01"),
            "update_id": lit(1),
            "exported_at": lit(1),
        }
    )

    assert monthly.backfill_months(lake, market, updates_df) == {"2022-09", "2030-01"}
    partitions_after = {
        partition_value(folder): folder
        for folder in lake.folders(monthly.ITEMS_BY_MONTH)
    }
    assert set(partitions_before.items()) - set(partitions_after.items()) == {
        ("2022-09", partitions_before["2022-09"])
    }
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in file_mtimes.items())
    monthly.backfill_months(lake, market, updates_df)
    assert_matches_sql(
        lake.read(monthly.ITEMS_BY_MONTH).drop(monthly.MONTH_COLUMN),
        awkward,
        "{{order_items_detailed}}",
    )


def test_backfill_matches_full_rebuild(spark, awkward, lake):
    monthly.order_items_month_backfill(spark, awkward, lake.root, since="2000-01-01")
    rebuild_sql = "WITH order_headers AS {{updated_orders}} SELECT * FROM {{order_items_detailed}}"
    assert_matches_sql(
        lake.read(monthly.ITEMS_BY_MONTH).drop(monthly.MONTH_COLUMN),
        awkward,
        rebuild_sql,
    )


def test_sample_has_exact_stratum_counts_and_all_related_rows(spark, awkward, lake):
    sample_df = order_sample(spark, awkward, lake.root, share=0.3)
    strata_df = sample_df.groupBy("stratum", "stratum_size").agg(
        count("*").alias("drawn")
    )
    expected_sql = """
        SELECT lower(order_status) stratum, count(*) stratum_size, (3 * count(*) + 9) // 10 drawn
        FROM order_headers GROUP BY 1
    """
    assert_matches_sql(strata_df, awkward, expected_sql)
    count_cols = {
        "order_items": "item_rows",
        "order_payments": "payment_rows",
        "order_reviews": "review_rows",
    }
    for table, count_col in count_cols.items():
        stored_df = lake.read(f"sample_{table}")
        mismatch_sql = f"""
            SELECT count(*) FROM drawn s
            WHERE {count_col} <> (SELECT count(*) FROM {table} t WHERE t.order_id = s.order_id)
                OR {count_col} <> (SELECT count(*) FROM stored t WHERE t.order_id = s.order_id)
        """
        assert query_rows(awkward, mismatch_sql, drawn=sample_df, stored=stored_df) == [
            (0,)
        ]


def test_sample_selects_lowest_hashes_regardless_of_row_order(spark):
    orders_df = spark.range(200_000).select(
        col("id").cast("string").alias("order_id"), lit("A").alias("order_status")
    )
    sampled_rows = collect_sorted_rows(
        stratified_sample_orders(orders_df, 0.07, seed=5).select("order_id")
    )
    lowest_hash_df = (
        orders_df.orderBy(xxhash64(lit(5).cast("long"), "order_id"))
        .limit(14_000)
        .select("order_id")
    )
    assert (
        sampled_rows
        == collect_sorted_rows(lowest_hash_df)
        == collect_sorted_rows(
            stratified_sample_orders(orders_df.repartition(5), 0.07, seed=5).select(
                "order_id"
            )
        )
    )
    assert sampled_rows != collect_sorted_rows(
        stratified_sample_orders(orders_df, 0.07, seed=6).select("order_id")
    )
    assert (
        0.48
        < sum(int(order_id) < 100_000 for order_id, in sampled_rows) / len(sampled_rows)
        < 0.52
    )
    assert stratified_sample_orders(
        create_local_df(spark, [], "order_id string, order_status string"), 0.5, 1
    ).isEmpty()
