"""Check exact nearest-neighbor search against brute-force scoring of all pairs."""

import math
from itertools import zip_longest

import numpy as np
import pytest

from marketlake.definitions import load_query
from marketlake.llm.queries import nearest_embeddings
from marketlake.llm.search import Vectors, quantize, prune_candidates, top_k
from marketlake.operators.frames import create_local_df
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict[int, list[int]], k: int, metric: str) -> list[tuple]:
    def score(a: list[int], b: list[int]) -> int:
        raw_score = sum(
            x * y if metric == "inner_product" else -((x - y) ** 2)
            for x, y in zip_longest(a, b, fillvalue=0)
        )
        return max(-(2**63), min(raw_score, 2**63 - 1))

    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        neighbors = sorted(
            (-score(vectors[query_id], vector), n)
            for n, vector in vectors.items()
            if n != query_id
        )[:k]
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(neighbors, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("metric", "block_components"), [("inner_product", 400), ("euclidean", 1 << 19)]
)
def test_top_k_matches_brute_force_with_ties_and_edge_case_vectors(
    spark, metric, block_components
):
    values = np.random.default_rng(1).normal(size=(300, 21))
    values[::3] = values[0]
    valid_rows = [(n - 20, row) for n, row in enumerate(values.tolist())]
    valid_rows += [
        (500, []),
        (505, [0.0] * 21),
        (510, [-0.3, 2.0]),
        (515, [1e9] * 21),
        (516, [-1e9] * 21),
    ]
    invalid_rows = [
        (600, None),
        (605, [1.0, None]),
        (610, [math.nan]),
        (615, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = quantize(
        with_conflicting_columns(
            create_local_df(
                spark, valid_rows + valid_rows[:9] + invalid_rows, EMBEDDINGS_SCHEMA
            ),
            "vector",
        )
    )
    neighbors_df = top_k(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 7, metric, block_components
    )
    quantized = {
        vec_id: [math.floor(1024 * x) for x in row] for vec_id, row in valid_rows
    }
    assert sorted(collect_sorted_rows(neighbors_df)) == brute_force_knn(
        quantized, 7, metric
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_ties_are_broken_by_smallest_id_across_search_rounds(spark, metric):
    rows = [(n, [float(n % 2), 1.0]) for n in range(100)] + [(100, [-1e16, -1e16])]
    vectors_df = quantize(create_local_df(spark, rows, EMBEDDINGS_SCHEMA), scale=900)
    neighbors_df = top_k(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 3, metric, block_components=40
    )
    quantized = {vec_id: [math.floor(900 * x) for x in row] for vec_id, row in rows}
    assert sorted(collect_sorted_rows(neighbors_df)) == brute_force_knn(
        quantized, 3, metric
    )


def test_pruning_reduces_candidates_without_false_negatives():
    values = (np.random.default_rng(2).normal(size=(2000, 64)) * 128).astype(np.int64)
    vectors = Vectors.of(np.arange(2000), values)
    scores = values[:20] @ values[20:].T
    thresholds = np.sort(scores)[:, -10]
    candidates = set(
        zip(
            *prune_candidates(
                vectors[:20], vectors[20:], thresholds.astype(float), "inner_product"
            )
        )
    )
    assert (
        set(zip(*np.nonzero(scores > thresholds[:, None]))) <= candidates
        and len(candidates) < 0.6 * scores.size
    )


def test_top_k_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = quantize(
        create_local_df(spark, [(0, [1.0]), (1, [-1.0])], EMBEDDINGS_SCHEMA)
    )
    empty_df = quantize(create_local_df(spark, [], EMBEDDINGS_SCHEMA))
    assert sorted(collect_sorted_rows(top_k(vectors_df, vectors_df))) == [
        (0, 1, 1, -(1024**2)),
        (1, 1, 0, -(1024**2)),
    ]
    assert (
        top_k(vectors_df, empty_df).collect()
        == top_k(empty_df, empty_df).collect()
        == []
    )


def test_corpus_results_match_reference_sql(spark, large):
    assert_matches_sql(
        nearest_embeddings(spark, large), large, load_query("nearest_embeddings")
    )
