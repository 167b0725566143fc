"""Exact, byte-level passage deduplication using longest-previous-factor arrays.

A single suffix array would be many times the size of the corpus, and nearly all of its suffixes would have
no match. Instead, suffixes are first partitioned into buckets so that no long match spans two buckets:

1. Each window of `min_bytes` is assigned an anchor (a minimizer): the minimum hash of its n-grams. Identical
   windows have the same anchor. Consecutive windows with the same anchor form a segment.
2. Identical segments are deduplicated, keeping the first. A segment whose anchor then occurs only once
   cannot match any other, so its text is never shuffled.
3. A skewed anchor with too much text, such as at the edge of a widely quoted passage, is split by
   re-segmenting with longer n-grams, up to the full window size.
4. A suffix array is built for each bucket of anchors. The previous and next smaller positions in the array
   give each suffix its longest earlier match, and matches of at least `min_bytes` are removed.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from marketlake.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    let,
    require_at_least,
    text_bytes,
    join_document_attributes,
    with_struct_fields,
)
from marketlake.llm.grams import iter_blocks, gram_hashes, sliding_minimum
from marketlake.llm.suffix_arrays import (
    lcp_array,
    longest_previous_factor,
    suffix_array,
)
from marketlake.llm.workers import (
    rowwise_arrow_udf,
    prepare_workers,
    ranges,
    run_start_mask,
)
from marketlake.operators.frames import union_all
from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_result,
)

# Maximum bytes of text per anchor in a suffix array, which needs about 100 bytes of memory per input byte.
ANCHOR_BYTES = 1 << 19

# Suffix sorting is expensive per byte, so Spark's default partition size would produce long, skewed tasks.
_BUCKETS_PER_TASK = 8

_CHUNK_KEY = [*DOCUMENT_KEY_COLUMNS, "origin"]
_SEGMENT_SCHEMA = "doc long, version long, origin int, start int, size int, anchor long, recurs boolean, digest binary"
_SPAN_SCHEMA = "doc long, version long, start int, end int"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    anchor_bytes: int = ANCHOR_BYTES,
) -> DataFrame:
    """Remove from each `text` all bytes covered by a substring of `min_bytes` that also starts earlier in the corpus.

    Corpus order is by document id, then byte offset. If `keep_first` is false, the other occurrence may start
    anywhere, so every copy is removed. Matches may overlap, never cross document boundaries, and are
    computed against the original input. Triggers Spark jobs.

    Returns all rows with two columns added or replaced: `removed`, the maximal removed byte ranges as
    `start` and `end`, and `kept`, the remaining bytes. Null text is treated as empty. Rows with the same id
    and text count as one document and get the same result; documents with a null id sort last.
    """
    require_at_least(1, min_bytes=min_bytes, anchor_bytes=anchor_bytes)
    prepare_workers(docs.sparkSession)
    spans = materialize_result(
        lambda: _repeated_spans(docs, min_bytes, keep_first, anchor_bytes)
    )
    result_schema = StructType.fromDDL(
        "removed array<struct<start: int, end: int>>, kept binary"
    )
    remove_spans_udf = rowwise_arrow_udf(_remove_spans, result_schema)
    return join_document_attributes(
        docs,
        spans,
        lambda df, attrs: with_struct_fields(
            df,
            remove_spans_udf(text_bytes(), attrs.starts, attrs.ends),
            result_schema.names,
        ),
    )


def decode_remaining_text(remaining_bytes: Column) -> Column:
    """Decode the remaining bytes as UTF-8, dropping partial characters left at span boundaries."""
    return rowwise_arrow_udf(
        lambda content: content.decode("utf-8", "ignore"), StringType()
    )(remaining_bytes)


def _repeated_spans(
    docs: DataFrame, min_bytes: int, keep_first: bool, anchor_bytes: int
) -> DataFrame:
    """Return the `starts` and `ends` of the spans to remove from each affected document. Spans may overlap."""
    pieces = docs.select(
        *document_key(), lit(0).alias("origin"), text_bytes().alias("content")
    )
    position = struct(*DOCUMENT_KEY_COLUMNS, "start", "origin")
    end = (col("start") + col("size")).alias("end")
    spans = []
    for gram in sorted(
        {math.ceil(min_bytes / 4), min_bytes - min_bytes // 16, min_bytes}
    ):
        segments = materialize_result(
            partial(_segments_sharing_anchors, pieces, min_bytes, gram)
        )
        position_bounds = F.min(position).alias("first"), F.max(position).alias("last")
        segment_groups = materialize(
            segments.groupBy("anchor", "digest", "size").agg(
                *position_bounds, F.max("recurs").alias("recurs")
            )
        )
        duplicates = segments.join(
            segment_groups.filter(col("first") != col("last")).select(
                "digest", "first"
            ),
            "digest",
        )
        duplicates = (
            duplicates.filter(position != col("first")) if keep_first else duplicates
        )
        spans.append(
            materialize(duplicates.select(*DOCUMENT_KEY_COLUMNS, "start", end))
        )

        unique_segments = _with_content(
            _filter_shared_anchors(segment_groups).select("first.*", "size", "anchor"),
            pieces,
        )
        unique_segments, total_bytes = materialize_with_metrics(
            unique_segments, F.sum("size")
        )
        anchor_sizes = unique_segments.groupBy("anchor").agg(
            F.sum("size").alias("size")
        )
        skewed_anchors, skewed_count = materialize_with_count(
            anchor_sizes.filter(col("size") > anchor_bytes).select("anchor")
        )
        search = partial(
            _search_buckets,
            math.ceil(2 * (total_bytes or 1) / anchor_bytes),
            min_bytes,
            keep_first,
        )
        if not skewed_count or gram == min_bytes:
            spans.append(search(unique_segments))
            break
        spans.append(search(unique_segments.join(skewed_anchors, "anchor", "anti")))
        pieces = unique_segments.join(skewed_anchors, "anchor", "semi").select(
            *DOCUMENT_KEY_COLUMNS, col("start").alias("origin"), "content"
        )
    spans_by_doc = (
        union_all(spans)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    return spans_by_doc.select(
        *DOCUMENT_KEY_COLUMNS,
        col("spans.start").alias("starts"),
        col("spans.end").alias("ends")
    )


def _segments_sharing_anchors(pieces: DataFrame, window: int, gram: int) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_segments = [
                (np.full(len(starts), row), starts + offset, *rest)
                for row, content in enumerate(batch["content"])
                for offset, block in iter_blocks(content.as_py(), window)
                for starts, *rest in [_split_segments(block, window, gram)]
            ]
            if block_segments:
                row_indices, starts, sizes, anchors, recurs, digests = map(
                    np.concatenate, zip(*block_segments)
                )
                chunk_keys = batch.select(_CHUNK_KEY).take(row_indices)
                starts, sizes = (starts + chunk_keys["origin"].to_numpy()).astype(
                    np.int32
                ), sizes.astype(np.int32)
                columns = [
                    *chunk_keys.columns,
                    starts,
                    sizes,
                    anchors,
                    recurs,
                    pa.array(digests, pa.binary()),
                ]
                yield pa.record_batch(
                    columns,
                    [*_CHUNK_KEY, "start", "size", "anchor", "recurs", "digest"],
                )

    return _filter_shared_anchors(
        materialize(pieces.mapInArrow(segment_batches, _SEGMENT_SCHEMA))
    )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(1 + col("recurs").cast("int")).alias("uses")
    )
    shared_anchors = anchor_counts.filter("uses > 1").select("anchor")
    return join_group_aggregates(segments, shared_anchors, "anchor", "semi")


def _split_segments(text: bytes, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Return each segment's start, size, anchor, whether the anchor recurs in the text, and 128-bit content digest.

    Periodic text has the same anchor throughout, so segments are capped at `window` windows.
    """
    hashes = gram_hashes(text, gram)
    min_hashes = sliding_minimum(hashes, window - gram + 1)
    run_starts = np.flatnonzero(run_start_mask(min_hashes))
    segments_per_run = -(-np.diff(run_starts, append=len(min_hashes)) // window)
    starts = np.repeat(run_starts, segments_per_run) + window * ranges(
        np.zeros_like(segments_per_run), segments_per_run
    )
    ends = np.append(starts[1:], len(min_hashes)) + window - 1
    anchors = min_hashes[starts]
    candidate_hashes = np.sort(hashes[hashes <= anchors.max()])
    recurs = (
        np.searchsorted(candidate_hashes, anchors, "right")
        - np.searchsorted(candidate_hashes, anchors)
        > 1
    )
    digests = [
        xxhash.xxh3_128_digest(text[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return (
        starts,
        ends - starts,
        anchors.view(np.int64),
        recurs,
        np.array(digests, object),
    )


def _with_content(segments: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add each segment's `content` by joining back to its source chunk in `pieces`."""
    segments_by_chunk = segments.groupBy(*_CHUNK_KEY).agg(
        collect_list(struct("start", "size", "anchor")).alias("segments")
    )

    def attach_content(content: Column, segment: Column) -> Column:
        segment_bytes = substring(
            content, segment["start"] - col("origin") + 1, segment["size"]
        )
        return segment.withField("content", segment_bytes)

    segments_with_content = let(
        col("content"),
        lambda content: transform(
            "segments", lambda segment: attach_content(content, segment)
        ),
    )
    return (
        pieces.join(segments_by_chunk.hint("shuffle_hash"), _CHUNK_KEY)
        .select(*_CHUNK_KEY, inline(segments_with_content))
        .distinct()
    )


def _search_buckets(
    buckets: int, min_bytes: int, keep_first: bool, segments: DataFrame
) -> DataFrame:
    bucketed = segments.select(
        *DOCUMENT_KEY_COLUMNS,
        "start",
        "content",
        pmod(xxhash64("anchor"), lit(buckets)).alias("bucket")
    )
    bucketed = bucketed.repartition(math.ceil(buckets / _BUCKETS_PER_TASK), "bucket")
    return bucketed.groupBy("bucket").applyInArrow(
        lambda bucket: _find_bucket_matches(bucket, min_bytes, keep_first), _SPAN_SCHEMA
    )


def _find_bucket_matches(
    bucket: pa.Table, min_bytes: int, keep_first: bool
) -> pa.Table:
    """Find the repeated spans in a bucket. Segments are sorted before concatenation so that offsets follow corpus order."""
    columns = [*DOCUMENT_KEY_COLUMNS, "start", "content"]
    segments = bucket.group_by(columns, use_threads=False).aggregate([])
    segments = segments.sort_by(
        [(name, "ascending") for name in [*DOCUMENT_KEY_COLUMNS, "start"]]
    )
    contents = segments["content"].to_pylist()
    text = b"".join(contents)
    sizes = np.array([len(content) for content in contents])
    ends = np.cumsum(sizes)
    suffix_lengths = np.repeat(ends, sizes) - np.arange(len(text))

    suffixes = suffix_array(text, suffix_lengths)
    suffixes = suffixes[suffix_lengths[suffixes] >= min_bytes]
    lcp = lcp_array(text, suffix_lengths, suffixes)
    match_lengths = np.zeros(len(text), np.int64)
    match_lengths[suffixes] = longest_previous_factor(suffixes, lcp, min_bytes)
    if not keep_first:
        match_lengths[suffixes] = np.maximum(
            match_lengths[suffixes], longest_previous_factor(-suffixes, lcp, min_bytes)
        )

    # Pad each segment by one position so that spans from adjacent segments are not merged.
    starts = np.flatnonzero(match_lengths)
    padded_starts = starts + np.searchsorted(ends, starts, "right")
    starts, stops = _merge_spans(padded_starts, padded_starts + match_lengths[starts])
    segment_starts = ends - sizes + np.arange(len(sizes))
    row_indices = np.searchsorted(segment_starts, starts, "right") - 1
    offsets = segments["start"].to_numpy()[row_indices] - segment_starts[row_indices]
    bounds = [(bound + offsets).astype(np.int32) for bound in (starts, stops)]
    return pa.table(
        [*segments.select(DOCUMENT_KEY_COLUMNS).take(row_indices).columns, *bounds],
        [*DOCUMENT_KEY_COLUMNS, "start", "end"],
    )


def _remove_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple[list, bytes]:
    if not starts:
        return [], text
    starts, ends = (
        bounds.tolist() for bounds in _merge_spans(np.array(starts), np.array(ends))
    )
    return list(zip(starts, ends)), b"".join(
        text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. `starts` and `ends` do not need to be in matching order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    return starts[is_run_start], ends[np.roll(is_run_start, -1)]
