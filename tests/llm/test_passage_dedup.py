"""Check passage deduplication and its suffix, LCP and LPF arrays against brute force. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from marketlake.llm.passage_dedup import decode_remaining_text, remove_repeated_passages
from marketlake.llm.queries import repeated_passages
from marketlake.llm.suffix_arrays import (
    lcp_array,
    longest_previous_factor,
    suffix_array,
)
from tests.compare import collect_sorted_rows, query_rows
from tests.llm.corpora import (
    make_documents,
    deduplicate_and_sort,
    conflicting_columns_preserved,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def brute_force_passage_dedup(
    rows: list[tuple], min_bytes: int, keep_first: bool
) -> list[tuple]:
    """Return (doc_id, removed spans, kept bytes) for each row by hashing every sliding window."""
    texts = {row: (row[1] or "").encode() for row in deduplicate_and_sort(rows)}
    windows = {
        row: [hash(text[i : i + min_bytes]) for i in range(len(text) - min_bytes + 1)]
        for row, text in texts.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    seen = set()
    results = {}
    for row, text in texts.items():
        mask = bytearray(len(text))
        for i, window in enumerate(windows[row]):
            if window in seen if keep_first else counts[window] > 1:
                mask[i : i + min_bytes] = b"x" * min_bytes
            seen.add(window)
        kept_bytes = bytes(byte for byte, masked in zip(text, mask) if not masked)
        results[row] = (
            row[0],
            tuple(match.span() for match in re.finditer(b"x+", mask)),
            kept_bytes,
        )
    return [results[row] for row in rows]


def count_results(rows: list) -> Counter:
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("\0a", min_size=1, max_size=40).map(str.encode), min_size=1, max_size=5
    ),
    st.integers(1, 9),
)
def test_suffix_lcp_and_lpf_arrays_match_brute_force(segments, min_length):
    text = b"".join(segments)
    suffix_lengths = np.concatenate(
        [np.arange(len(segment), 0, -1) for segment in segments]
    )
    suffixes = [text[i : i + suffix_lengths[i]] for i in range(len(text))]
    order = suffix_array(text, suffix_lengths)
    assert [suffixes[i] for i in order] == sorted(suffixes)
    order = order[suffix_lengths[order] >= min_length]
    lcp = lcp_array(text, suffix_lengths, order)
    assert lcp[1:].tolist() == [
        len(commonprefix([suffixes[a], suffixes[b]])) for a, b in zip(order, order[1:])
    ]
    expected_lpf = [
        max(
            (len(commonprefix([suffixes[i], other])) for other in suffixes[:i]),
            default=0,
        )
        for i in order
    ]
    assert longest_previous_factor(order, lcp, min_length).tolist() == [
        n * (n >= min_length) for n in expected_lpf
    ]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("anchor_bytes", [1 << 19, 600], ids=["roomy", "crowded"])
def test_removed_spans_match_brute_force(spark, keep_first, anchor_bytes):
    rng = random.Random(2)
    passage = random_text(rng, 30, "cc")
    bits = "".join(rng.choices("01", k=300))
    rows = [
        (n, f"{random_text(rng, n % 9)} {passage[n % 7 :]} {random_text(rng, n % 5)}")
        for n in range(60)
    ]
    rows += [
        (100 + n, bits[start : start + rng.randint(46, 51)])
        for n, start in enumerate(rng.choices(range(250), k=90))
    ]
    rows += [(200 + n, rows[0][1]) for n in range(30)]
    rows += [
        (300, "a" * 700),
        (301, "abc" * 200),
        (302, "z" * 48),
        (303, "y" * 49),
        *edge_case_rows(rng),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "kept")
    result = remove_repeated_passages(docs, 48, keep_first, anchor_bytes).collect()
    assert count_results(result) == Counter(
        brute_force_passage_dedup(rows, 48, keep_first)
    )
    assert conflicting_columns_preserved(result)


def test_matches_do_not_span_documents_and_partial_utf8_characters_are_dropped(spark):
    docs = make_documents(
        spark,
        [
            (1, "abcd"),
            (2, "efgh"),
            (3, "abcdefgh"),
            (4, "12345678é"),
            (5, "12345678è!"),
        ],
    )
    deduped_df = remove_repeated_passages(docs, 8).select(
        "doc_id", decode_remaining_text(col("kept"))
    )
    assert collect_sorted_rows(deduped_df) == [
        (1, "abcd"),
        (2, "efgh"),
        (3, "abcdefgh"),
        (4, "12345678é"),
        (5, "!"),
    ]


def test_corpus_results_match_brute_force(spark, small):
    rows = query_rows(small, "SELECT doc_id, text FROM documents")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = {
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_passage_dedup(
            rows, 400, keep_first=False
        )
    }
    assert Counter(collect_sorted_rows(repeated_passages(spark, small))) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_report_includes_input_size_and_measures_duplicates_in_bytes_not_words(
    spark, tmp_path
):
    long_text, short_text = (
        " ".join(f"{stem}{number:02}" for number in range(60))
        for stem in ("longer", "s")
    )
    texts = [
        f"A{long_text}B",
        f"C{long_text}D",
        f"E{short_text}F",
        f"G{short_text}H",
        long_text.upper(),
    ]
    spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert collect_sorted_rows(report_df) == [
        (0, 541, 539),
        (1, 541, 539),
        (2, 241, 0),
        (3, 241, 0),
        (4, 539, 0),
    ]
