"""Tests for the backtracking BPE encoder against the tokenizers library. All texts are synthetic."""

import hashlib
import json
import os
import random
import struct
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from marketlake.llm.bpe import TokenizerTables, with_tokens
from marketlake.llm.queries import BPE_FILE, bpe_tokenizer, token_round_trip
from tests.compare import collect_sorted_rows, query_rows
from tests.llm.corpora import (
    make_documents,
    conflicting_columns_preserved,
    edge_case_rows,
    with_conflicting_columns,
)

EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "'s",
    "'",
    "a",
    "the",
    "1",
    "=",
    "\0",
    "é",
]


@pytest.fixture(scope="module")
def description() -> str:
    return Path(os.environ["TOKENIZER_DIR"], BPE_FILE).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library(description) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(description)


@pytest.fixture(scope="module")
def tables(description) -> TokenizerTables:
    return TokenizerTables(json.loads(description))


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_encode(tokenizer: tokenizers.Tokenizer, text: str | None) -> bytes:
    return pack_token_ids(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*EDGE_CASE_STRINGS, "<|endoftext|>"]) | st.text(max_size=6)
    ).map("".join)
)
def test_encode_matches_reference(tables, library, text):
    assert tables.encoder.encode(text.encode()) == reference_encode(library, text)


def test_character_classes_match_reference(tables, library):
    code_points = [
        *range(0xD800),
        *range(0xF900, 0x20000),
        *range(0x20000, 0x40000, 7),
        *range(0xE0000, 0xE0200),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert tables.encoder.encode(text.encode()) == reference_encode(library, text)


def test_long_unbroken_runs_match_reference(tables, library):
    random_letters = "".join(random.Random(1).choices("etaoinsh", k=50_000))
    for text in (
        random_letters,
        "a" * 30_001,
        "=" * 9_999,
        "0" * 5_003,
        " " * 3_000 + "x",
    ):
        assert tables.encoder.encode(text.encode()) == reference_encode(library, text)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_decode_matches_reference(tables, library, ids):
    assert tables.decode(pack_token_ids(ids)) == library.decode(
        ids, skip_special_tokens=False
    )


def test_rejects_unsupported_tokenizer(description):
    with pytest.raises(ValueError, match="plain byte-level"):
        TokenizerTables(json.loads(description) | {"normalizer": {"type": "Lowercase"}})


def test_edge_case_rows_round_trip(spark, library):
    tokenizer = bpe_tokenizer(spark)
    docs = with_conflicting_columns(
        make_documents(spark, edge_case_rows(random.Random(2))), "token_ids"
    )
    rows = (
        with_tokens(docs, tokenizer)
        .withColumn("decoded", tokenizer.decode(col("token_ids")))
        .collect()
    )
    assert len(rows) == docs.count() and conflicting_columns_preserved(rows)
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            reference_encode(library, row.text),
            row.text or "",
        )
        assert row.n_tokens * 4 == len(row.token_ids)
    assert with_tokens(make_documents(spark, []), tokenizer).collect() == []


def test_corpus_round_trip_matches_reference(spark, small, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        packed_ids = reference_encode(library, text)
        return (
            doc_id,
            len(packed_ids) // 4,
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = query_rows(small, "SELECT doc_id, text FROM documents")
    assert sorted(collect_sorted_rows(token_round_trip(spark, small))) == sorted(
        build_expected_row(*row) for row in rows
    )
