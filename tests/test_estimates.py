"""Tests that sketch-based estimates stay within their documented error bounds."""

import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from marketlake.reports import estimates
from tests.compare import collect_sorted_rows, query_rows

EXTRACTS = pytest.mark.parametrize("extract", ["large", "awkward", "empty"])


@EXTRACTS
def test_seller_reach(spark, request, extract):
    location = request.getfixturevalue(extract)
    rows = query_rows(
        location,
        """
        SELECT item_rows, n, approx_orders, orders, approx_products, products, approx_people, people
        FROM result FULL JOIN (
            SELECT seller_id, count(*) n, count(DISTINCT order_id) orders, count(DISTINCT product_id) products,
                count(DISTINCT customer_unique_id) people
            FROM order_items LEFT JOIN order_headers USING (order_id) LEFT JOIN customers USING (customer_id)
            WHERE seller_id IS NOT NULL GROUP BY 1
        ) USING (seller_id)
        """,
        result=estimates.approx_seller_reach(spark, location),
    )
    for item_rows, exact_rows, *distinct_counts in rows:
        assert item_rows == exact_rows
        assert all(
            abs(estimate - exact) <= 0.1 * exact
            for estimate, exact in zip(distinct_counts[::2], distinct_counts[1::2])
        )


@EXTRACTS
def test_buyer_rollups_use_persisted_sketches(spark, request, extract, lake):
    location = request.getfixturevalue(extract)
    rollups_df = estimates.approx_buyer_rollups(spark, location, lake.root)
    sketch_path = lake.path(estimates.BUYER_SKETCHES).replace(":/", ":///")
    assert all(path.startswith(sketch_path) for path in rollups_df.inputFiles())
    exact_rows = query_rows(
        location,
        """
        SELECT ['month_state', 'month', 'state', 'total'][grouping(month, customer_state) + 1], month, customer_state,
            count(*), count(DISTINCT customer_unique_id)
        FROM (SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month FROM order_headers)
        JOIN customers USING (customer_id)
        WHERE month IS NOT NULL AND customer_unique_id IS NOT NULL
        GROUP BY CUBE (month, customer_state) HAVING count(*) > 0
        """,
    )
    estimated_buyers = {row[:4]: row[4] for row in collect_sorted_rows(rollups_df)}
    assert estimated_buyers.keys() == {row[:4] for row in exact_rows}
    assert all(
        abs(estimated_buyers[row[:4]] - row[4]) <= 0.05 * row[4] for row in exact_rows
    )


@EXTRACTS
def test_delivery_quantiles(spark, request, extract):
    location = request.getfixturevalue(extract)
    rows = query_rows(
        location,
        """
        SELECT order_count, p50_hours, p90_hours, p99_hours, hours
        FROM result FULL JOIN (
            SELECT seller_state, customer_state,
                list_sort(list((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 3.6e9))
                    AS hours
            FROM (SELECT DISTINCT order_id, seller_state FROM order_items JOIN sellers USING (seller_id))
            JOIN order_headers USING (order_id) JOIN customers USING (customer_id)
            WHERE order_delivered_customer_date >= order_purchase_timestamp
                AND seller_state IS NOT NULL AND customer_state IS NOT NULL
            GROUP BY ALL
        ) USING (seller_state, customer_state)
        """,
        result=estimates.approx_delivery_quantiles(spark, location),
    )
    for count, *quantiles, hours in rows:
        assert count == len(hours)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low = max(int((probability - 0.01) * count) - 1, 0)
            high = min(int((probability + 0.01) * count) + 1, count - 1)
            assert hours[low] - 1e-9 <= estimate <= hours[high] + 1e-9


def assert_frequent_keys(spark, location):
    rows = query_rows(
        location,
        """
        SELECT approx_rows, total_rows, n, total
        FROM result FULL JOIN (
            SELECT key_kind, key_value, count(*) n, sum(count(*)) OVER (PARTITION BY key_kind) total
            FROM order_items UNPIVOT (key_value FOR key_kind IN (product_id AS product, seller_id AS seller))
            GROUP BY key_kind, key_value
        ) USING (key_kind, key_value)
        WHERE approx_rows IS NOT NULL OR n >= total / 1000
        """,
        result=estimates.approx_frequent_keys(spark, location),
    )
    for estimate, total_rows, exact, exact_total in rows:
        assert (
            total_rows == exact_total
            and exact >= exact_total / 2000
            and abs(estimate - exact) <= exact_total / 2000
        )
    return len(rows)


@EXTRACTS
def test_frequent_keys(spark, request, extract):
    assert_frequent_keys(spark, request.getfixturevalue(extract))


def test_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    row_id = col("id")
    product_id = when(row_id % 2 == 0, floor(sqrt(row_id / 2 % 500_000))).otherwise(
        row_id + 1000
    )
    items_df = spark.range(0, 1_000_000, 1, 6).select(
        product_id.cast("string"), row_id.cast("string")
    )
    items_df.toDF("product_id", "seller_id").write.parquet(
        str(tmp_path / "order_items.parquet")
    )
    assert assert_frequent_keys(spark, str(tmp_path)) > 200
