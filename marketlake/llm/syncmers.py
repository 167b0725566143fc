"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (`k` bytes of text) is an anchor if its smallest s-mer (substring of `s` bytes) is at its start
or end. Selection depends only on the k-mer, so a passage has the same anchors regardless of context,
and any `k - s` consecutive k-mers include at least one anchor. A fingerprint lists a text's anchors
with their positions. Two texts share a passage where anchors match at a constant offset.
"""

import base64
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from marketlake.llm.grams import iter_blocks, gram_hashes, sliding_minimum
from marketlake.llm.workers import rowwise_arrow_udf, prepare_workers, run_start_mask

# Each anchor is stored as a one-byte delta from the previous position and a five-byte hash.
_ANCHOR_BYTES = 6


@dataclass(frozen=True)
class Syncmers:
    """A closed-syncmer fingerprinting scheme with a density of about `2 / (k - s + 1)` anchors per byte.

    Every passage of `2k - s - 1` bytes contains an anchor. Null text is treated as empty and has an empty
    fingerprint. Text too short to contain an anchor is hashed whole as a single anchor. All s-mers tied
    for smallest count, so `aaaa...` has an anchor at every position.
    """

    k: int = 32
    s: int = 8

    def __post_init__(self):
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("k must exceed s by 1 to 255, and s must be positive")

    def fingerprint(self, text: Column) -> Column:
        """Return the text's anchors encoded as Base64. Equal texts have equal fingerprints."""
        prepare_workers(SparkSession.active())
        return rowwise_arrow_udf(self.pack, StringType())(text.cast("binary"))

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of two fingerprinted texts covered by shared passages: 1 if equal, even if empty."""
        prepare_workers(SparkSession.active())
        return rowwise_arrow_udf(self.compare, DoubleType())(left, right)

    def shared_passages(self, left: Column, right: Column) -> Column:
        """Return two fingerprints' shared passages as an array of `left_start`, `right_start` and `length`, in bytes."""
        prepare_workers(SparkSession.active())
        passage_schema = StructType.fromDDL(
            "left_start long, right_start long, length long"
        )
        passages_udf = rowwise_arrow_udf(
            lambda a, b: list(
                zip(*self.match(unpack_fingerprint(a), unpack_fingerprint(b)))
            ),
            ArrayType(passage_schema),
        )
        return passages_udf(left, right)

    def against(self, text: Column, *others: Column) -> Column:
        """Return the `fingerprint` and similarity to `text` (`likeness`) for `text`, then each of `others`, in one pass."""
        prepare_workers(SparkSession.active())

        def compare_to_first(*texts: bytes | None) -> list[tuple[str, float]]:
            fingerprints = [self.pack(value) for value in texts]
            return [
                (fingerprint, self.compare(fingerprints[0], fingerprint))
                for fingerprint in fingerprints
            ]

        return_type = ArrayType(
            StructType.fromDDL("fingerprint string, likeness double")
        )
        return rowwise_arrow_udf(compare_to_first, return_type)(
            *(column.cast("binary") for column in (text, *others))
        )

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the closed syncmers."""
        positions = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for offset, block in iter_blocks(text, self.k):
            smer_hashes = gram_hashes(block, self.s)
            min_hashes = sliding_minimum(smer_hashes, self.k - self.s + 1)
            anchor_indices = np.flatnonzero(
                (min_hashes == smer_hashes[: len(min_hashes)])
                | (min_hashes == smer_hashes[self.k - self.s :])
            )
            positions.append(offset + anchor_indices)
            hashes.append(gram_hashes(block, self.k)[anchor_indices])
        return np.concatenate(positions), np.concatenate(hashes)

    def pack(self, text: bytes | None) -> str:
        if not text:
            return ""
        positions, hashes = self.anchors(text)
        if not len(positions):
            positions = np.zeros(1, np.int64)
            hashes = np.array([xxhash.xxh3_64_intdigest(text)], np.uint64)
        deltas = positions.astype(np.uint64)
        deltas[1:] -= deltas[:-1]
        packed = (hashes >> np.uint64(24) << np.uint64(8) | deltas).astype("<u8")
        return base64.b64encode(
            packed.view(np.uint8).reshape(-1, 8)[:, :_ANCHOR_BYTES].tobytes()
        ).decode()

    def match(
        self, left: tuple, right: tuple
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the left starts, right starts and lengths of anchor runs that match at a constant offset.

        Repeated anchors are paired in order of occurrence: first with first, second with second.
        """
        (left_positions, left_hashes), (right_positions, right_hashes) = left, right
        _, left_indices, right_indices = np.intersect1d(
            _disambiguate_hashes(left_hashes),
            _disambiguate_hashes(right_hashes),
            True,
            True,
        )
        order = np.argsort(left_indices)
        left_indices = left_indices[order]
        right_indices = right_indices[order]
        left_starts = left_positions[left_indices]
        right_starts = right_positions[right_indices]
        is_run_start = run_start_mask(left_starts - right_starts) | run_start_mask(
            left_indices - np.arange(len(left_indices))
        )
        is_run_end = np.roll(is_run_start, -1)
        return (
            left_starts[is_run_start],
            right_starts[is_run_start],
            left_starts[is_run_end] - left_starts[is_run_start] + self.k,
        )

    def compare(self, left: str | None, right: str | None) -> float:
        if (left or "") == (right or ""):
            return 1.0
        if not left or not right:
            return 0.0
        unpacked = unpack_fingerprint(left), unpack_fingerprint(right)
        *starts_per_text, lengths = self.match(*unpacked)
        if not len(lengths):
            return 0.0
        total_span = sum(
            positions[-1] + self.k - positions[0] for positions, _ in unpacked
        )
        return float(
            sum(_count_covered_bytes(starts, lengths) for starts in starts_per_text)
            / total_span
        )


def with_fingerprints(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from each row's `text` without a shuffle."""
    return docs.withColumn("fingerprint", scheme.fingerprint(col("text")))


def unpack_fingerprint(fingerprint: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into its anchor positions and 40-bit hashes."""
    packed = np.frombuffer(base64.b64decode(fingerprint or ""), np.uint8).reshape(
        -1, _ANCHOR_BYTES
    )
    hashes = np.zeros((len(packed), 8), np.uint8)
    hashes[:, : _ANCHOR_BYTES - 1] = packed[:, 1:]
    return packed[:, 0].cumsum(dtype=np.int64), hashes.view("<u8").ravel()


def _disambiguate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Make duplicate hashes unique by appending their occurrence index."""
    order = np.argsort(hashes, kind="stable")
    indices = np.arange(len(hashes))
    occurrence_indices = np.empty(len(hashes), np.uint64)
    occurrence_indices[order] = indices - np.maximum.accumulate(
        indices * run_start_mask(hashes[order])
    )
    return (hashes << np.uint64(24)) + occurrence_indices


def _count_covered_bytes(starts: np.ndarray, lengths: np.ndarray) -> int:
    """Count the bytes in the union of the ranges."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    return ends[-1] - starts[0] - np.maximum(starts[1:] - ends[:-1], 0).sum()
