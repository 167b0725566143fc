"""Tests for source targets against reference SQL and the block schedule against its definition. All texts are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from marketlake.definitions import load_query
from marketlake.llm import mixing
from marketlake.llm.queries import source_mix
from marketlake.operators.frames import create_local_df
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    conflicting_columns_preserved,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory) -> str:
    """Write a skewed corpus: one dominant source, small sources that get exhausted, an empty source and a null source."""
    rng = random.Random(1)
    doc_counts = {"huge": 150, "B": 2, "a": 30, "é": 1, "": 9, None: 12, "z": 40}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, random_text(rng, rng.randint(0, 90)), None, source)
        for n, source in enumerate(sources)
    ]
    corpus_dir = tmp_path_factory.mktemp("lopsided")
    make_documents(spark, [*rows, (900, None, None, "empty")]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize("corpus", ["small", "lopsided"])
def test_targets_match_sql_and_are_met_to_nearest_word(spark, request, corpus):
    location = request.getfixturevalue(corpus)
    mixed = source_mix(spark, location)
    assert_matches_sql(
        mixed.drop("taken", "source"), location, load_query("source_mix_targets")
    )
    rows, sampled_words = mixed.collect(), Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[row.source] - row.target) <= 0.5 and row.taken <= 3 * row.size
        for row in rows
    )


def test_slots_follow_van_der_corput_sequence(spark, split_groups):
    block_counts = {"a": 700, "b": 1, "c": 333, "d": 90}
    block_sources = [
        source for source, count in block_counts.items() for _ in range(count)
    ]
    expected, scheduled_counts = [], Counter()
    for slot in range(2048):
        if (block_index := int(f"{slot:011b}"[::-1], 2)) < len(block_sources):
            expected.append(
                (
                    slot,
                    block_sources[block_index],
                    scheduled_counts[block_sources[block_index]],
                )
            )
            scheduled_counts[block_sources[block_index]] += 1
            assert all(
                abs(scheduled_counts[source] - len(expected) * n / len(block_sources))
                < 5
                for source, n in block_counts.items()
            )
    sources = create_local_df(spark, block_counts.items(), "source string, blocks long")
    assert sorted(collect_sorted_rows(mixing.schedule_blocks(sources))) == expected


def test_mix_fills_blocks_deterministically_and_keeps_edge_case_rows_intact(spark):
    rng = random.Random(2)
    rows = [
        (n, random_text(rng, 5 + n), None, "abc"[n % 3]) for n in range(60)
    ] + edge_case_rows(rng)
    docs = with_conflicting_columns(make_documents(spark, rows))
    sizes = mixing.document_sizes(docs)
    targets = mixing.source_targets(
        sizes,
        create_local_df(spark, [("a", 5.0), ("b", 0.0), (None, 1.0)], WEIGHTS_SCHEMA),
    )
    schedule = mixing.mix(sizes, targets, block_words=64)
    assert collect_sorted_rows(schedule) == collect_sorted_rows(
        mixing.mix(sizes.repartition(5), targets, block_words=64)
    )

    words_by_block = defaultdict(int)
    for part in schedule.orderBy("slot", "offset").collect():
        assert (
            part.offset == words_by_block[part.source, part.slot]
            and part.first_word + part.words <= part.size
        )
        words_by_block[part.source, part.slot] += part.words
    assert (
        max(words_by_block.values()) == 64
        and sum(word_count < 64 for word_count in words_by_block.values()) <= 2
    )

    mixed = mixing.mixed_documents(docs, schedule).collect()
    assert Counter(row.doc_id for row in mixed if row.source) == dict.fromkeys(
        range(0, 60, 3), 3
    )
    assert {(row.doc_id, row.text) for row in mixed} <= {
        row[:2] for row in rows
    } and conflicting_columns_preserved(mixed)


def test_documents_can_be_reconstructed_from_blocks(spark):
    rng = random.Random(3)
    rows = [
        (n, f" {random_text(rng, 9 * n)}\r\n\né\xa0é ", None, "ab"[n % 2])
        for n in range(20)
    ] + edge_case_rows(rng)
    docs = with_conflicting_columns(
        make_documents(spark, rows), "slot", "offset", "parts", "words"
    )
    sizes = mixing.document_sizes(docs)
    two_pass_targets = mixing.source_targets(
        sizes, mixing.cyclic_weights(sizes), share=2.0, max_passes=2
    )
    blocks = (
        mixing.mixed_blocks(docs, mixing.mix(sizes, two_pass_targets, block_words=50))
        .orderBy("source", "slot")
        .collect()
    )
    reconstructed = []
    for block in blocks:
        assert (
            block.words
            == sum(len(part.text.encode().split()) for part in block.parts)
            <= 50
        )
        for part in block.parts:
            prefix = reconstructed.pop()[1] if part.first_word else ""
            reconstructed.append((part.doc_id, prefix + part.text))
    assert Counter(reconstructed) == {
        (row[0], row[1].lstrip()): 2 for row in rows if (row[1] or "").strip()
    }
    assert sum(block.words < 50 for block in blocks) <= 3


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_no_blocks(spark, rows):
    sizes = mixing.document_sizes(make_documents(spark, rows))
    schedule = mixing.mix(
        sizes, mixing.source_targets(sizes, mixing.cyclic_weights(sizes))
    )
    assert [
        row.taken for row in mixing.with_sampled_word_counts(sizes, schedule).collect()
    ] == [0] * len(rows)
    assert mixing.mixed_blocks(make_documents(spark, rows), schedule).collect() == []
