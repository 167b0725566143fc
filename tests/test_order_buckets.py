"""Tests that analytical tables built together share one set of inputs bucketed by order ID."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit

from marketlake.definitions import load_query
from marketlake.jobs.build import ANALYTICAL_TABLES, shared_inputs
from marketlake.operators import reach
from marketlake.operators.skew import SMALL_GROUP_SETTING
from marketlake.plans import order_buckets
from marketlake.sources.market import Market, read_market
from tests.buckets import FORCE_BUCKETING_CONF, shuffles_by_order
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.conftest import settings


@pytest.fixture(autouse=True)
def every_market_is_large(spark):
    with settings(spark, FORCE_BUCKETING_CONF):
        yield


def test_shared_buckets_avoid_order_shuffles_and_are_cleaned_up(spark, awkward):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with shared_inputs(read_market(spark, awkward), ANALYTICAL_TABLES) as market:
        assert list(checkpoint_dir.glob("*/order_items_joined"))
        for table, build_table in ANALYTICAL_TABLES.items():
            result_df = build_table(market)
            assert not shuffles_by_order(result_df)
            assert_matches_sql(result_df, awkward, load_query(table))
    assert not list(checkpoint_dir.glob("*/order_items_joined"))
    assert not spark.catalog.listTables(pattern="order_buckets_*")


def test_duplicate_parent_keys_fan_out_joins_but_not_source_tables(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(order_buckets, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(order_buckets, "_DIRECT_BUCKETS", 0)
    base_market = read_market(spark, awkward)
    duplicated_market = Market(
        lambda name: base_market.table(name)
        .union(base_market.table(name))
        .selectExpr("*", "1 AS batch"),
        False,
    )
    with shared_inputs(duplicated_market, ANALYTICAL_TABLES) as market:
        assert market.is_bucketed
        for get_df in (
            lambda m: m.items,
            lambda m: m.orders,
            ANALYTICAL_TABLES["order_items_detailed"],
        ):
            assert_same_rows(
                collect_sorted_rows(get_df(market)),
                collect_sorted_rows(get_df(duplicated_market).drop("batch")),
            )


def test_hot_order_disables_bucketing(spark, awkward):
    market = read_market(spark, awkward)
    skewed_payments_df = market.payments.drop("order_id").selectExpr(
        "'hot' AS order_id", "*"
    )
    with settings(spark, {SMALL_GROUP_SETTING: "1"}):
        with shared_inputs(
            market.replacing(order_payments=skewed_payments_df), ANALYTICAL_TABLES
        ) as shared_market:
            assert not shared_market.is_bucketed


@pytest.mark.parametrize(
    "replaced, renewed", [("customers", "order_headers"), ("products", "order_items")]
)
def test_subsequent_build_rewrites_only_changed_inputs(
    spark, awkward, replaced, renewed
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    build_details = ANALYTICAL_TABLES["order_items_detailed"]
    market = read_market(spark, awkward)
    changed_market = market.replacing(
        **{replaced: market.table(replaced).filter("hash(*) % 2 = 0")}
    )
    with order_buckets.keeping_buckets():
        with shared_inputs(market, ANALYTICAL_TABLES) as first_inputs:
            pass
        with shared_inputs(changed_market, ANALYTICAL_TABLES) as second_inputs:
            assert second_inputs.reviews is first_inputs.reviews
            for name in ("order_headers", "order_items"):
                assert len(list(checkpoint_dir.glob(f"*/{name}_joined"))) == 1 + (
                    name == renewed
                )
            assert_same_rows(
                collect_sorted_rows(build_details(second_inputs)),
                collect_sorted_rows(build_details(changed_market)),
            )
    assert not list(checkpoint_dir.glob("*/*_joined"))


@pytest.mark.parametrize("crowd", [1, 10**9], ids=["crowded", "roomy"])
def test_stores_only_duplicate_review_ids_but_counts_all_reviews(
    spark, awkward, monkeypatch, crowd
):
    monkeypatch.setattr(reach, "CROWD", crowd)
    market = read_market(spark, awkward)
    id_counts = dict(
        collect_sorted_rows(
            market.reviews.dropna(subset="review_id").groupBy("review_id").count()
        )
    )
    duplicate_ids = {review_id for review_id, count in id_counts.items() if count > 1}
    assert 0 < len(duplicate_ids) < len(id_counts)
    with shared_inputs(market, ANALYTICAL_TABLES) as shared_market:
        assert {row.review_id for row in shared_market.reviews.collect()} == {
            None,
            *duplicate_ids,
        }
        for table in ("sellers_performance", "customer_experience"):
            assert_matches_sql(
                ANALYTICAL_TABLES[table](shared_market), awkward, load_query(table)
            )


def test_duplicate_orders_in_extract_do_not_inflate_review_counts(spark, awkward):
    market = read_market(spark, awkward)
    build_experience = ANALYTICAL_TABLES["customer_experience"]
    duplicated_market = market.replacing(
        order_headers=market.orders.union(market.orders)
    )
    with shared_inputs(duplicated_market, ANALYTICAL_TABLES) as shared_market:
        assert_same_rows(
            collect_sorted_rows(build_experience(shared_market)),
            collect_sorted_rows(build_experience(duplicated_market)),
        )


def test_accounts_are_bucketed_unless_skewed(spark, awkward):
    market = read_market(spark, awkward)
    build_experience = ANALYTICAL_TABLES["customer_experience"]
    with shared_inputs(market, ANALYTICAL_TABLES) as shared_market:
        assert shared_market.account_buckets
    hot_customer_id = lit(market.customers.first().customer_id).alias("customer_id")
    extra_orders_df = spark.range(30_000).select(
        concat(lit("bulk"), "id").alias("order_id"), hot_customer_id
    )
    skewed_market = market.replacing(
        order_headers=market.orders.unionByName(
            extra_orders_df, allowMissingColumns=True
        )
    )
    with shared_inputs(skewed_market, ANALYTICAL_TABLES) as shared_market:
        assert shared_market.is_bucketed and not shared_market.account_buckets
        assert_same_rows(
            collect_sorted_rows(build_experience(shared_market)),
            collect_sorted_rows(build_experience(skewed_market)),
        )


def test_tables_are_written_with_zstd_compression(spark, lake, tmp_path):
    lake.write("ids", spark.range(100).coalesce(1))
    [file] = tmp_path.rglob("part-*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
