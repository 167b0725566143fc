"""Long, highly repetitive texts that maximize ties and matches. All texts are synthetic."""

import os
import struct

import pytest
import tokenizers
import xxhash

from marketlake.llm.bpe import with_tokens
from marketlake.llm.passage_dedup import remove_repeated_passages
from marketlake.llm.queries import BPE_FILE, bpe_tokenizer
from marketlake.llm.simhash import near_duplicates
from marketlake.llm.syncmers import Syncmers
from tests.llm.corpora import make_documents

UNITS = ["a", " ", "ho\n", "😀"]
TEXTS = [unit * (600_000 // len(unit.encode())) for unit in UNITS]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(spark, list(enumerate(TEXTS)))


def column(df, name: str) -> list:
    return [value for _, value in sorted(df.select("doc_id", name).collect())]


def test_passage_dedup_keeps_only_first_occurrence(docs):
    assert column(remove_repeated_passages(docs), "kept") == [
        unit.encode() for unit in UNITS
    ]


def test_simhash_equals_hash_of_single_distinct_shingle(docs):
    shingles = [TEXTS[0], None, "ho ho ho ho", TEXTS[3]]
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42) if shingle else 0
        for shingle in shingles
    ]
    assert [
        signed % 2**64 for signed in column(near_duplicates(docs), "fingerprint")
    ] == hashes


def test_bpe_tokens_match_reference_tokenizer(spark, docs):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BPE_FILE)
    )
    for text, packed in zip(
        TEXTS, column(with_tokens(docs, bpe_tokenizer(spark)), "token_ids"), strict=True
    ):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert packed == struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("text", TEXTS, ids=["letter", "space", "line", "emoji"])
def test_similarity_of_text_and_its_first_half_is_two_thirds(text):
    scheme = Syncmers()
    full_fingerprint, half_fingerprint = (
        scheme.pack(part.encode()) for part in (text, text[: len(text) // 2])
    )
    assert scheme.compare(full_fingerprint, half_fingerprint) == pytest.approx(
        2 / 3, abs=0.001
    )
