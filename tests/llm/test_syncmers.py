"""Check syncmer anchors against their definition, and similarity scores on edited texts. All texts are synthetic."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from marketlake.llm.grams import BLOCK_BYTES, gram_hashes
from marketlake.llm.syncmers import Syncmers, unpack_fingerprint, with_fingerprints
from marketlake.operators.frames import create_local_df
from tests.llm.corpora import (
    make_documents,
    conflicting_columns_preserved,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

SCHEME = Syncmers()


@settings(deadline=None, database=None)
@given(
    st.text("ab é", max_size=70).map(str.encode), st.integers(1, 10), st.integers(1, 9)
)
def test_anchors_match_closed_syncmer_definition(text, s, max_gap):
    k = s + max_gap
    smer_hashes = [
        int(gram_hashes(text[i : i + s], s)[0]) for i in range(len(text) - s + 1)
    ]
    kmers = [smer_hashes[i : i + max_gap + 1] for i in range(len(text) - k + 1)]
    expected_positions = [
        i for i, kmer in enumerate(kmers) if min(kmer) in (kmer[0], kmer[-1])
    ]
    positions, hashes = Syncmers(k, s).anchors(text)
    assert positions.tolist() == expected_positions
    assert hashes.tolist() == [
        gram_hashes(text[i : i + k], k)[0] for i in expected_positions
    ]
    assert (np.diff(positions) <= max_gap).all()


def test_anchors_are_context_independent_across_block_boundaries():
    rng = random.Random(1)
    passage = random_text(rng, 200).encode()
    prefix = rng.randbytes(BLOCK_BYTES - 500)
    standalone = unpack_fingerprint(SCHEME.pack(passage))
    embedded = unpack_fingerprint(SCHEME.pack(prefix + passage + b" and more"))
    in_passage = (embedded[0] >= len(prefix)) & (
        embedded[0] <= len(prefix) + len(passage) - SCHEME.k
    )
    assert np.array_equal(
        embedded[0][in_passage] - len(prefix), standalone[0]
    ) and np.array_equal(embedded[1][in_passage], standalone[1])


def test_similarity_and_shared_passages(spark):
    rng = random.Random(2)
    a, b, c = (random_text(rng, 300) for _ in range(3))
    pairs = [
        (a, a),
        (a + b, a + c),
        (a + b, b + a),
        (a, b),
        (None, ""),
        (None, a),
        ("hi", "ho"),
    ]
    pairs += [("a" * 900, "a" * 450)]
    pairs_df = create_local_df(spark, pairs, "one string, other string").coalesce(1)
    left = SCHEME.fingerprint(col("one"))
    right = SCHEME.fingerprint(col("other"))
    result_df = pairs_df.select(
        SCHEME.likeness(left, right),
        SCHEME.likeness(right, left),
        SCHEME.shared_passages(left, right),
    )
    scores, swapped_scores, passages = zip(*result_df.collect())
    assert (
        scores == swapped_scores
        and np.allclose(scores, [1, 0.5, 1, 0, 1, 0, 0, 2 / 3], atol=0.04)
        and scores[2] < 1
    )
    assert [passage.right_start - passage.left_start for passage in passages[2]] == [
        len(b),
        -len(a),
    ]
    for left_start, right_start, length in passages[2]:
        assert (a + b)[left_start : left_start + length] == (b + a)[
            right_start : right_start + length
        ]


def test_edge_case_fingerprints_match_iff_texts_match(spark):
    docs = with_conflicting_columns(
        make_documents(spark, edge_case_rows(random.Random(3))), "fingerprint"
    )
    rows = with_fingerprints(docs).collect()
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert len(rows) == docs.count() and conflicting_columns_preserved(rows)
    assert with_fingerprints(make_documents(spark, [])).collect() == []
