"""Near-duplicate documents by SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints lie within the radius only if some variant is within half the radius of both. So every
distinct fingerprint emits all its variants, they are shuffled so that equal ones meet, and the
fingerprints that collide are verified and linked.

At radius 4 a fingerprint has 2,081 variants. They are shuffled by their stem, their lowest bits, and all
variants of a fingerprint with the same stem travel as one row, to be spelled out where they arrive. A
crowded stem is lengthened until its variants fit a task. That always ends, because no more
fingerprints can share a whole variant than one fingerprint has variants.
"""

import math
from functools import cache, partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    row_number,
    shiftleft,
    struct,
    to_json,
)
from pyspark.sql.types import LongType

from marketlake.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    document_key,
    require_at_least,
    text_bytes,
    unique_column_name,
    join_document_attributes,
)
from marketlake.llm.workers import rowwise_arrow_udf, prepare_workers, run_start_mask
from marketlake.operators.components import connected_components
from marketlake.operators.frames import union_all
from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import (
    materialize,
    materialize_with_count,
    materialize_result,
)

BITS = 64
HASH_SEED = 42

# How many variants are spelled out at once, at most. Each takes about 40 bytes then.
BUCKET_VARIANTS = 3_000_000

_PREFIX_GROWTH = 8
_SHINGLE_BATCH_SIZE = 1 << 16


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    bucket_variants: int = BUCKET_VARIANTS,
) -> DataFrame:
    """For each row: `doc_id`, its `fingerprint` as a signed number, and `component_id`. Runs jobs when called.

    Fingerprints that differ in at most `radius` bits are linked, and `component_id` is the smallest
    id that can be reached over links; it is null only if no document there has an id. A text without
    words, or a null one, has fingerprint 0 and is linked like any other. Repeated rows each get their
    result. Columns other than `doc_id` and `text` are not read.
    """
    grouped = _assign_components(docs, shingle_words, radius, bucket_variants)
    return grouped.select(
        "doc_id",
        "fingerprint",
        nullif("first.doc", lit(NULL_ID_SENTINEL)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    bucket_variants: int = BUCKET_VARIANTS,
) -> DataFrame:
    """One row of each component of `near_duplicates`, that with the smallest id, with all its columns.

    The texts are sorted only if a document that stays has several rows, of which one has to be chosen.
    """
    grouped = _assign_components(docs, shingle_words, radius, bucket_variants)
    firsts = (
        grouped.filter(struct(*DOCUMENT_KEY_COLUMNS) == col("first"))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .count()
    )
    firsts, repeated = materialize_with_count(firsts, col("count") > 1)
    copy = unique_column_name(docs, "copy")

    def one_row_each(rows: DataFrame, first: Column) -> DataFrame:
        others = [
            docs[f"`{name.replace('`', '``')}`"]
            for name in docs.columns
            if name != "text"
        ]
        same_document = Window.partitionBy(
            *(first[name] for name in DOCUMENT_KEY_COLUMNS)
        ).orderBy(to_json(struct(*others)))
        return (
            rows.withColumn(copy, row_number().over(same_document))
            .filter(col(copy) == 1)
            .drop(copy)
        )

    return join_document_attributes(
        docs,
        firsts.select(*DOCUMENT_KEY_COLUMNS),
        one_row_each if repeated else lambda rows, _: rows,
        "inner",
    )


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The bits that over half of the shingles' XXH64 hashes have. A-Z is lower-cased; fewer words are one shingle."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def fingerprint_links(
    fingerprints: DataFrame, count: int, radius: int, bucket_variants: int
) -> DataFrame:
    """Enough links `a`, `b` between `count` distinct fingerprints to connect all that lie within `radius`."""
    half = (radius + 1) // 2
    wanted_buckets = 3 * count * _hamming_ball_size(BITS, half) / bucket_variants
    depth, next_depth = 0, min(
        BITS, max(_PREFIX_GROWTH, math.ceil(wanted_buckets).bit_length())
    )
    rows = fingerprints.select("fingerprint", lit(0).cast("long").alias("flipped"))
    links = []
    while True:
        rows, depth = (
            _expand_variant_prefixes(rows, depth, next_depth, half),
            next_depth,
        )
        sizes = lit(
            [_hamming_ball_size(BITS - depth, half - used) for used in range(half + 1)]
        )
        loads = rows.groupBy("stem").agg(
            F.sum(sizes[bit_count("flipped")]).alias("variants")
        )
        crowded, crowded_count = materialize_with_count(
            loads.filter(col("variants") > bucket_variants).select("stem")
        )
        if not crowded_count or depth == BITS:
            return union_all([*links, _link_collisions(rows, depth, radius)])
        links.append(
            _link_collisions(
                join_group_aggregates(rows, crowded, "stem", "anti"), depth, radius
            )
        )
        rows = materialize(join_group_aggregates(rows, crowded, "stem", "semi"))
        next_depth = min(BITS, depth + _PREFIX_GROWTH)


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, bucket_variants: int
) -> DataFrame:
    """Each row's id, key and fingerprint, with the key of the `first` document of its component."""
    require_at_least(1, shingle_words=shingle_words, bucket_variants=bucket_variants)
    require_at_least(0, radius=radius)
    prepare_workers(docs.sparkSession)
    simhash = rowwise_arrow_udf(
        partial(fingerprint, shingle_words=shingle_words), LongType()
    )
    prints = materialize(
        docs.select(
            "doc_id", *document_key(), simhash(text_bytes()).alias("fingerprint")
        )
    )

    def firsts() -> DataFrame:
        distinct, count = materialize_with_count(
            prints.groupBy("fingerprint").agg(
                F.min(struct(*DOCUMENT_KEY_COLUMNS)).alias("own")
            )
        )
        components = connected_components(
            fingerprint_links(distinct, count, radius, bucket_variants), "a", "b"
        )
        members = distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        members = members.withColumn("component", coalesce("component", "fingerprint"))
        leaders = members.groupBy("component").agg(F.min("own").alias("first"))
        return join_group_aggregates(members, leaders, "component").select(
            "fingerprint", "first"
        )

    return prints.join(materialize_result(firsts), "fingerprint")


def _expand_variant_prefixes(
    rows: DataFrame, depth: int, next_depth: int, half: int
) -> DataFrame:
    """Decide bits `depth` up to `next_depth` of the variants, in every way that the flips left allow."""
    choices = array(
        *(lit(_flip_masks(depth, next_depth, half - used)) for used in range(half + 1))
    )
    flipped = col("flipped").bitwiseOR(col("choice"))
    stem = shiftleft(col("fingerprint").bitwiseXOR(flipped), BITS - next_depth)
    branched = rows.withColumn("choice", explode(choices[bit_count("flipped")]))
    return branched.select("fingerprint", flipped.alias("flipped"), stem.alias("stem"))


def _link_collisions(rows: DataFrame, depth: int, radius: int) -> DataFrame:
    def link(bucket: pa.Table) -> pa.Table:
        prints = bucket["fingerprint"].to_numpy()
        a, b = _find_colliding_pairs(
            prints, bucket["flipped"].to_numpy(), depth, (radius + 1) // 2
        )
        verified = _bit_count(prints[a] ^ prints[b]) <= radius
        roots = _component_roots(len(prints), a[verified], b[verified])
        joined = roots != np.arange(len(prints))
        return pa.table({"a": prints[joined], "b": prints[roots[joined]]})

    return rows.groupBy("stem").applyInArrow(
        lambda bucket: link(bucket.sort_by("fingerprint")), "a long, b long"
    )


def _find_colliding_pairs(
    prints: np.ndarray, flipped: np.ndarray, depth: int, half: int
) -> tuple[np.ndarray, np.ndarray]:
    """Spell out a stem's variants and return distinct pairs of rows that share one.

    Each row is paired only with the row nearest to the variant. If two rows lie within the radius,
    both are within it of the row nearest to their midpoint, so no connection is lost.
    """
    used = _bit_count(flipped)
    variants, owners = [], []
    for count in range(half + 1):
        rows = np.flatnonzero(used == count).astype(np.int32)
        flips = _flip_masks(depth, BITS, half - count)
        variants.append(((prints[rows] ^ flipped[rows])[:, None] ^ flips).ravel())
        owners.append(np.repeat(rows, len(flips)))
    variants = np.concatenate(variants)
    owners = np.concatenate(owners)
    order = np.argsort(variants)
    heads = run_start_mask(variants[order])
    shared = order[~(heads & np.roll(heads, -1))]
    variants = variants[shared]
    owners = owners[shared].astype(np.int64)
    heads = run_start_mask(variants)
    nearness = _bit_count(variants ^ prints[owners]) * len(prints) + owners
    hubs = (np.minimum.reduceat(nearness, np.flatnonzero(heads)) % len(prints))[
        np.cumsum(heads) - 1
    ]
    return np.divmod(
        np.unique((owners * len(prints) + hubs)[owners != hubs]), len(prints)
    )


def _component_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row connected to each row, so that a bucket hands on at most one link per fingerprint."""
    roots = np.arange(count)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        apart = roots[a] != roots[b]
        a, b = roots[a[apart]], roots[b[apart]]
    return roots


@cache
def _flip_masks(low: int, high: int, most: int) -> np.ndarray:
    """Every mask of at most `most` of the bits from `low` up to `high`."""
    masks = (
        sum(1 << bit for bit in bits)
        for size in range(most + 1)
        for bits in combinations(range(low, high), size)
    )
    return np.fromiter(masks, np.uint64).view(np.int64)


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, size) for size in range(radius + 1))


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64)).astype(np.int64)
