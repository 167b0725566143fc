"""Byte-level BPE encoding without replaying the merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that
re-encoding the pair's bytes yields the same two tokens (van Antwerpen and Neubeck, 2024). The encoder greedily
takes the longest Aho-Corasick match at each position and backtracks to shorter tokens when a pair is
incompatible. Dead-end positions are never retried, which keeps the running time linear.
Decoding gathers bytes using a table of token offsets.
"""

import json
import math
import re
import struct
from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import count

import ahocorasick
import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length
from pyspark.sql.types import BinaryType, StringType, StructType

from marketlake.files import FileSystemClient
from marketlake.llm.corpus import with_struct_fields
from marketlake.llm.workers import rowwise_arrow_udf, prepare_workers, ranges

ID_BYTES = 4

# Per-worker cache sizes: encoded words (about 140 bytes each) and pair compatibility slots (a prime number).
MAX_CACHED_WORDS = 600_000
PAIR_SLOTS = 2_097_143

# Letters and numbers added after Unicode 16, which the tokenizer format still treats as symbols.
_NEWER_UNICODE_CHARS = (
    "\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003ffff"
)
_LETTER = rf"[\p{{L}}--[{_NEWER_UNICODE_CHARS}]]"
_NUMBER = rf"[\p{{N}}--[{_NEWER_UNICODE_CHARS}]]"

# Byte-level pre-tokenizer: tokens never cross the boundary between two matches.
_PRETOKENIZE_PATTERN = regex.compile(
    rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?[^\s{_LETTER}{_NUMBER}]+|\s+(?!\S)|\s+"
)

# A space followed by non-whitespace always starts a pre-token. The listed bytes are UTF-8 lead bytes of Unicode spaces.
_WORD_START = re.compile(rb" (?=[^\s\xc2\xe1-\xe3])")

_MAX_CACHED_WORD_BYTES = 64
_TOKEN_BATCH_SIZE = 1 << 18


class Tokenizer:
    """A byte-level BPE tokenizer exposed as column functions. Its vocabulary-sized lookup tables are broadcast.

    Token ids are packed as little-endian uint32 values, the format used for training.
    Nulls are encoded and decoded as empty text. Special token strings are encoded as their special token ids.
    """

    def __init__(self, spark: SparkSession, path: str):
        prepare_workers(spark)
        self._tables = spark.sparkContext.broadcast(
            TokenizerTables(json.loads(FileSystemClient(spark, path).read_text(path)))
        )

    def encode(self, text: Column) -> Column:
        tables = self._tables
        return rowwise_arrow_udf(
            lambda data: tables.value.encoder.encode(data or b""), BinaryType()
        )(text.cast("binary"))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode the text in one pass, returning a struct of `token_ids` and `decoded`."""
        tables = self._tables

        def encode_and_decode(data: bytes | None) -> tuple[bytes, str]:
            packed = tables.value.encoder.encode(data or b"")
            return packed, tables.value.decode(packed)

        schema = StructType.fromDDL("token_ids binary, decoded string")
        return rowwise_arrow_udf(encode_and_decode, schema)(text.cast("binary"))

    def decode(self, ids: Column) -> Column:
        """Decode packed token ids. Unknown ids are skipped, and invalid UTF-8 becomes the replacement character."""
        tables = self._tables
        return rowwise_arrow_udf(
            lambda packed: tables.value.decode(packed or b""), StringType()
        )(ids)


def with_tokens(
    docs: DataFrame, tokenizer: Tokenizer, decode: bool = False
) -> DataFrame:
    """Tokenize `text`, adding or replacing `token_ids`, `n_tokens` and optionally `decoded`. Does not shuffle."""
    if decode:
        encoded_df = with_struct_fields(
            docs, tokenizer.round_trip(col("text")), ["token_ids", "decoded"]
        )
    else:
        encoded_df = docs.withColumn("token_ids", tokenizer.encode(col("text")))
    return encoded_df.withColumn(
        "n_tokens", (length("token_ids") / ID_BYTES).cast("long")
    )


class TokenizerTables:
    """Encoding and decoding lookup tables built from a tokenizer's JSON config."""

    def __init__(self, description: dict):
        _check_supported(description)
        vocab = description["model"]["vocab"]
        alphabet = _byte_alphabet()
        id_to_text = {token: text.translate(alphabet) for text, token in vocab.items()}
        self.special = {
            added["content"].encode(): added["id"]
            for added in description["added_tokens"]
        }
        vocab_size = max([*id_to_text, *self.special.values()]) + 1

        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: list[tuple[int, int] | None] = [None] * vocab_size
        self.rank = [-1] * vocab_size
        reachable = {token for token, text in id_to_text.items() if len(text) == 1}
        for rank, merge in enumerate(description["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            if (
                token not in reachable
                and reachable.issuperset(pair)
                and self.compatible(*pair)
            ):
                reachable.add(token)
                self.merge_rank[pair], self.parts[token], self.rank[token] = (
                    rank,
                    pair,
                    rank,
                )

        self.automaton = ahocorasick.Automaton()
        for token in reachable:
            self.automaton.add_word(
                id_to_text[token], (token, len(id_to_text[token]) - 1)
            )
        self.automaton.make_automaton()
        self.shorter = [
            self._longest_prefix(id_to_text.get(token, "")[:-1])
            for token in range(vocab_size)
        ]

        contents = [
            id_to_text.get(token, "").encode("latin-1", "replace")
            for token in range(vocab_size)
        ]
        for content, token in self.special.items():
            contents[token] = content
        self.lengths = [len(content) for content in contents]
        self.offsets = np.cumsum([0, *self.lengths, 0])
        self.contents = np.frombuffer(b"".join(contents), np.uint8)

    @cached_property
    def encoder(self) -> "Encoder":
        """The encoder, created lazily on each worker so that its caches are reused across that worker's tasks."""
        return Encoder(self)

    def compatible(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, by undoing merges in reverse rank order."""
        rank, rank_limit = self.rank, math.inf
        while self.merge_rank.get((left, right), math.inf) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], self.parts[left][1]
            elif rank[right] >= 0:
                rank_limit = rank[right] + 1
                right = self.parts[right][0]
            else:
                return True
        return False

    def decode(self, packed: bytes) -> str:
        tokens = np.minimum(
            np.frombuffer(packed, "<u4", len(packed) // ID_BYTES), len(self.lengths)
        )
        chunks = []
        for batch_start in range(0, len(tokens), _TOKEN_BATCH_SIZE):
            batch = tokens[batch_start : batch_start + _TOKEN_BATCH_SIZE]
            starts = self.offsets[batch]
            chunks.append(
                self.contents[
                    ranges(starts, self.offsets[batch + 1] - starts)
                ].tobytes()
            )
        return b"".join(chunks).decode("utf-8", "replace")

    def _longest_prefix(self, text: str) -> int | None:
        while text and text not in self.automaton:
            text = text[:-1]
        return self.automaton.get(text)[0] if text else None


class Encoder:
    """A backtracking BPE encoder that caches pair compatibility checks and encoded words."""

    def __init__(self, tables: TokenizerTables):
        self._tables = tables
        self._verdicts = array("q", [-1]) * PAIR_SLOTS
        self._after_space = _EncodingCache(self._encode_after_space)
        longest_first = sorted(tables.special, key=len, reverse=True)
        self._special = re.compile(
            b"(%s)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )

    def encode(self, text: bytes) -> bytes:
        packed = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                packed.append(struct.pack("<I", self._tables.special[part]))
            else:
                words = iter(_WORD_START.split(part))
                packed.extend(map(self._backtrack, _pretokenize(next(words))))
                packed.extend(map(self._after_space.__getitem__, words))
        return b"".join(packed)

    def _encode_after_space(self, word: bytes) -> bytes:
        """Encode a word with a leading space.

        Words with punctuation often miss the cache when the bare word would hit, so the first pre-token is looked up.
        """
        if word.isalpha():
            return self._backtrack(b" " + word)
        first, *rest = _pretokenize(b" " + word)
        return b"".join(
            [
                self._after_space[first[1:]] if rest else self._backtrack(first),
                *map(self._backtrack, rest),
            ]
        )

    def _backtrack(self, pretoken: bytes) -> bytes:
        """Encode a single pre-token as packed token ids."""
        lengths = self._tables.lengths
        shorter = self._tables.shorter
        compatible = self._compatible
        size = len(pretoken)
        longest_match = [0] * size
        for end_index, (token, end_offset) in self._tables.automaton.iter(
            pretoken.decode("latin-1")
        ):
            longest_match[end_index - end_offset] = token
        dead_end = bytearray(size + 1)
        tokens, position, token = [], 0, longest_match[0]
        while True:
            end = position + lengths[token]
            if not dead_end[end] and (not tokens or compatible(tokens[-1], token)):
                tokens.append(token)
                if end == size:
                    return struct.pack(f"<{len(tokens)}I", *tokens)
                position, token = end, longest_match[end]
            elif shorter[token] is not None:
                token = shorter[token]
            else:
                dead_end[position] = True
                token = tokens.pop()
                position -= lengths[token]

    def _compatible(self, left: int, right: int) -> int:
        """Check compatibility through a direct-mapped cache. Each slot stores its latest pair and a result bit."""
        pair = left << 31 | right
        entry = self._verdicts[pair % PAIR_SLOTS]
        if entry >> 1 != pair:
            entry = self._verdicts[pair % PAIR_SLOTS] = (
                pair << 1 | self._tables.compatible(left, right)
            )
        return entry & 1


class _EncodingCache(dict):
    """A cache of encodings for short words. Evicts the newest half when full, since frequent words appear early."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        self._encode = encode

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            for _ in range(MAX_CACHED_WORDS // 2):
                self.popitem()
        packed = self._encode(word)
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = packed
        return packed


def _pretokenize(text: bytes) -> list[bytes]:
    return [
        pretoken.encode()
        for pretoken in _PRETOKENIZE_PATTERN.findall(text.decode("utf-8", "replace"))
    ]


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points from 256 up to the non-printable bytes. Printable Latin-1 bytes are stored as is."""
    non_printable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return dict(zip(count(256), non_printable))


def _check_supported(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported = [
        model.get("type") != "BPE",
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        description.get("normalizer"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            added.get(name)
            for added in description["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, dropout or word marks"
        )
