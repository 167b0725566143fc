"""Check SimHash connected components against a brute-force pairwise comparison. All texts are synthetic."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
import xxhash

from marketlake.llm.queries import simhash_components
from marketlake.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicates,
)
from marketlake.llm.workers import prepare_workers
from marketlake.operators.frames import create_local_df
from tests.compare import collect_sorted_rows, query_rows
from tests.llm.corpora import (
    make_documents,
    conflicting_columns_preserved,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(nodes: list[int], edges: list[tuple]) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def pairs_within_hamming_distance(fingerprints: list[int], radius: int) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_simhash_dedup(rows: list[tuple]) -> Counter:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = list({value for _, value in fingerprints})
    components = reference_components(
        distinct_fingerprints, pairs_within_hamming_distance(distinct_fingerprints, 4)
    )
    return Counter(
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in fingerprints
                    if other in components[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    )


@pytest.mark.parametrize(
    ("radius", "bucket_variants"), [(4, 3_000_000), (4, 9_000), (3, 50_000), (0, 100)]
)
def test_fingerprint_links_yield_same_components_as_brute_force(
    spark, radius, bucket_variants
):
    rng, fingerprints = random.Random(radius), {0, -1, 2**63 - 1, -(2**63)}
    for _ in range(12):
        cluster = [rng.getrandbits(64)]
        for _ in range(25):
            cluster.append(
                rng.choice(cluster)
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
        fingerprints |= {value - 2**64 * (value >> 63) for value in cluster}
    prepare_workers(spark)
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(
        fingerprint_links(fingerprints_df, len(fingerprints), radius, bucket_variants)
    )
    assert reference_components(list(fingerprints), edges) == reference_components(
        list(fingerprints), pairs_within_hamming_distance(list(fingerprints), radius)
    )


def test_edge_cases_match_brute_force_and_dedup_keeps_one_row_per_component(spark):
    rng = random.Random(3)
    base_text = random_text(rng, 400)
    rows = [
        (n, f"{base_text} {random_text(rng, n % 12)}") for n in range(60)
    ] + edge_case_rows(rng)
    rows += [
        (100, "One two"),
        (101, "one\x0bTWO "),
        (102, "É"),
        (103, "one\xa0two"),
        (None, "no id here"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "fingerprint")
    expected = brute_force_simhash_dedup(rows)
    assert (
        Counter(
            (doc_id, value % 2**64, component)
            for doc_id, value, component in collect_sorted_rows(near_duplicates(docs))
        )
        == expected
    )
    deduped_rows = drop_near_duplicates(docs).collect()
    representatives = {
        (doc_id, value) for doc_id, value, component in expected if doc_id == component
    }
    assert Counter(
        (row.doc_id, reference_simhash(row.text)) for row in deduped_rows
    ) == Counter(representatives)
    assert conflicting_columns_preserved(deduped_rows) and {
        row.fingerprint for row in deduped_rows
    } == {"mine"}


def test_plan_has_no_sort_when_input_has_no_duplicate_rows(spark):
    deduped_df = drop_near_duplicates(
        make_documents(spark, [(1, "kalo mi"), (2, "KALO  mi"), (3, "tune rapo")])
    )
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [(1,), (3,)]
    assert "Sort" not in deduped_df._jdf.queryExecution().executedPlan().toString()


def test_corpus_results_match_brute_force(spark, small):
    actual = Counter(
        (doc_id, int(value, 16), component)
        for doc_id, value, component in collect_sorted_rows(
            simhash_components(spark, small)
        )
    )
    assert actual == brute_force_simhash_dedup(
        query_rows(small, "SELECT doc_id, text FROM documents")
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_documents(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
