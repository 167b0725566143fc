"""Tests comparing the operators with brute-force results on data with a hot key."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from marketlake.operators import baskets, reach, running
from marketlake.operators.centrality import basket_pagerank
from marketlake.operators.components import connected_components
from marketlake.operators.frames import create_local_df
from marketlake.operators.lineage import materialize
from marketlake.operators.medians import median_per_group
from marketlake.operators.ranking import deduplicate_by_key
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(params=["whole groups", "split groups"])
def either_path(request):
    if request.param == "split groups":
        request.getfixturevalue("split_groups")


def random_keyed_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    keys = ["hot"] * 10 + [None] * 3 + [f"k{n}" for n in range(12)]
    return [
        (rng.choice(keys), n, rng.choice([None, None, None, rng.randrange(-9, 9)]))
        for n in range(count)
    ]


@pytest.mark.parametrize("by", [["key"], []])
def test_window_measures(spark, either_path, by):
    rows = [*random_keyed_rows(600), *(("nulls", 1000 + n, None) for n in range(100))]
    result_df = running.with_window_measures(
        create_local_df(spark, rows, "key string, n int, value int"),
        by,
        [desc("n")],
        number=running.running_count(),
        size=running.group_count(),
        so_far=running.running_sum("value"),
        overall=running.group_sum("value"),
        low=running.running_min("value"),
        high=running.running_max("value"),
        before=running.previous_non_null("value"),
    )
    expected = []
    for key, n, value in rows:
        group = [row for row in rows if not by or row[0] == key]
        group_values = [v for _, _, v in group if v is not None]
        running_values = [v for _, m, v in group if m >= n and v is not None]
        preceding_values = [v for _, m, v in group if m > n and v is not None]
        sums = [
            sum(values) if values else None for values in (running_values, group_values)
        ]
        counts = (sum(m >= n for _, m, _ in group), len(group))
        extremes = (
            min(running_values, default=None),
            max(running_values, default=None),
        )
        expected.append(
            (
                key,
                n,
                value,
                *counts,
                *sums,
                *extremes,
                next(iter(preceding_values), None),
            )
        )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_skewed_group_is_split_across_partitions(spark, split_groups):
    skewed_df = spark.range(20_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key"), "id"
    )
    numbered_df = running.with_window_measures(
        skewed_df, ["key"], ["id"], number=running.running_count()
    )
    partition_counts = collect_sorted_rows(
        numbered_df.filter("key = -1")
        .groupBy(spark_partition_id())
        .agg(F.count("number"))
    )
    assert max(count for _, count in partition_counts) < 20_000 / 3 / 2


def test_medians(spark, either_path):
    rows = random_keyed_rows(900)
    groups = defaultdict(list)
    for key, _, value in rows:
        groups[key] += [] if value is None else [value]
    expected = [
        (key, len(values), float(statistics.median(values)))
        for key, values in groups.items()
        if values
    ]
    result_df = median_per_group(
        create_local_df(spark, rows, "key string, n int, value int"), ["key"], "value"
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_deduplicate_keeps_greatest_row_per_key(spark):
    rows = [*random_keyed_rows(200), ("alone", 0, None)]
    greatest_by_key = {row[0]: row for row in sorted(rows, key=lambda row: row[1])}
    deduplicated_df = deduplicate_by_key(
        create_local_df(spark, rows + rows[:50], "key string, n int, value int"),
        ["key"],
    )
    assert_same_rows(
        collect_sorted_rows(deduplicated_df), list(greatest_by_key.values())
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 700)
    chain = nodes[:300]
    star = nodes[300:500]
    other_nodes = nodes[500:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star)]
    edges += [rng.choices(other_nodes, k=2) for _ in range(130)]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    result_df = connected_components(
        create_local_df(spark, edges + edges[:9], "a int, b int"), "a", "b"
    )
    assert dict(collect_sorted_rows(result_df)) == {
        node: label for node, label in labels.items() if node != label
    }
    assert result_df.count() == result_df.select("node").distinct().count()


@pytest.fixture
def basket_data(spark, monkeypatch):
    """Return baskets of varying sizes, most above the large-basket threshold, and their brute-force pair counts."""
    monkeypatch.setattr(reach, "CROWD", 3)
    rng = random.Random(4)
    product_sets = [
        set(rng.sample(range(60), size))
        for size in [55, 30, 30, 12, *rng.choices(range(1, 8), k=70)]
    ]
    items = [
        (f"b{i}", f"p{product:02}")
        for i, basket in enumerate(product_sets)
        for product in basket
    ]
    pair_counts = Counter(
        (f"p{a:02}", f"p{b:02}")
        for basket in product_sets
        for a, b in itertools.permutations(basket, 2)
    )
    return (
        materialize(create_local_df(spark, items, "basket string, product string")),
        pair_counts,
    )


@pytest.mark.parametrize("min_baskets", [1, 2, 3, 5])
def test_frequent_pairs(basket_data, min_baskets):
    items_df, pair_counts = basket_data
    expected = [
        (a, b, count)
        for (a, b), count in pair_counts.items()
        if a < b and count >= min_baskets
    ]
    assert_same_rows(
        collect_sorted_rows(baskets.frequent_pairs(items_df, min_baskets)), expected
    )


@pytest.mark.parametrize("crowd", [3, 1000])
def test_count_reachable_targets(spark, monkeypatch, crowd):
    monkeypatch.setattr(reach, "CROWD", crowd)
    rng = random.Random(5)
    join_keys = ["hot"] * 12 + ["warm"] * 4 + [None, *(f"m{n}" for n in range(20))]
    source_edges = {
        (rng.choice([None, *range(25)]), rng.choice(join_keys)) for _ in range(120)
    }
    target_edges = [
        (rng.choice(join_keys), rng.choice([None, *range(40)])) for _ in range(150)
    ]
    reachable_pairs = {
        (a, c)
        for a, b in source_edges
        for via, c in target_edges
        if b == via and None not in (a, b, c)
    }
    result_df = reach.count_reachable_targets(
        create_local_df(spark, source_edges, "a int, b string"),
        create_local_df(spark, target_edges, "b string, c int"),
        "a",
        "b",
        "c",
    )
    assert dict(collect_sorted_rows(result_df)) == Counter(
        a for a, _ in reachable_pairs
    )


def partner_counts(items_df):
    reachable_df = reach.count_reachable_targets(
        items_df,
        items_df.withColumnRenamed("product", "partner"),
        "product",
        "basket",
        "partner",
    )
    return reachable_df.select("product", (col("reached") - 1).alias("partners"))


def test_partner_counts_and_pagerank(basket_data, either_path):
    items_df, pair_counts = basket_data
    items_with_sizes_df = baskets.with_basket_sizes(items_df)
    assert dict(collect_sorted_rows(partner_counts(items_with_sizes_df))) == Counter(
        a for a, _ in pair_counts
    )

    weights = Counter()
    for (product, _), count in pair_counts.items():
        weights[product] += count
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(7):
        scores = {
            p: 0.15 / len(weights)
            + 0.85 * sum(scores[q] * pair_counts[p, q] / weights[q] for q in weights)
            for p in weights
        }
    assert_same_rows(
        collect_sorted_rows(basket_pagerank(items_with_sizes_df, 7, 0.85)),
        [(p, weights[p], scores[p]) for p in weights],
    )


def test_large_basket_avoids_pair_explosion(spark):
    """Enumerating the large basket's product pairs would produce twenty billion rows."""
    large_basket_df = spark.range(200_000).select(
        lit(-1).cast("long").alias("basket"), col("id").alias("product")
    )
    small_baskets_df = spark.range(200_000).select(
        (col("id") / 2).cast("long").alias("basket"), col("id").alias("product")
    )
    items_df = large_basket_df.union(small_baskets_df)
    assert collect_sorted_rows(
        baskets.frequent_pairs(items_df, 2).groupBy("shared").count()
    ) == [(2, 100_000)]
    partners_df = partner_counts(baskets.with_basket_sizes(items_df))
    assert collect_sorted_rows(partners_df.groupBy("partners").count()) == [
        (199_999, 200_000)
    ]
