"""Exact top-k search over integer vectors, pruned by segment statistics (Hwang, Han and Ahn, 2012).

Cut two vectors into the same segments of n components. Over one segment their squared distance is at
least n times the squared difference of their means plus that of their deviations. The bound tightens
as segments get shorter, so pairs are tried coarse to fine against the query's k-th best score so far,
and only the survivors are scored exactly. Since `2 q.x = |q|^2 + |x|^2 - |q - x|^2`, the same bound caps
the inner product.

Queries and candidates meet in blocks of bounded size, and nothing is broadcast or collected. The candidate
blocks are searched in growing waves, and each query takes its k-th best score into the next wave. So the
larger the table, the greater the share of pairs that the bounds rule out.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from marketlake.llm.corpus import require_at_least
from marketlake.llm.workers import prepare_workers, ranges
from marketlake.operators.frames import create_local_df, union_all
from marketlake.operators.lineage import materialize, materialize_result
from marketlake.operators.ranking import top_per_key, deduplicate_by_key

Metric = Literal["inner_product", "euclidean"]

# How many components a block of queries, or of candidates, holds on average.
BLOCK_COMPONENTS = 1 << 19

# Each wave multiplies the number of candidate blocks searched so far by this.
WAVE_GROWTH = 4

# Candidates are shuffled once for each block of queries. No job shuffles more than this many times their table.
CANDIDATE_COPIES = 2

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_QUERY_TILE = 128
_CANDIDATE_TILE = 4096
_PAIR_COMPONENTS = 1 << 20

# Bounds are computed in doubles, so a pair is ruled out only if it misses by this share of its squared norms.
_ROUNDING_TOLERANCE = 1e-9


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """`vec_id` and `vector`, whose components are `floor(scale * x)`, of the rows that can take part in a search.

    Rows without an id, and embeddings that are null or hold null or non-finite components, are left out.
    Of rows with the same id, the greatest vector is taken. Runs a job when called.
    """
    values = col("embedding").cast("array<double>")
    finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vectors = embeddings.filter(col("vec_id").isNotNull() & finite).select(
        col("vec_id").cast("long"),
        transform(values, lambda x: floor(x * scale)).alias("vector"),
    )
    return deduplicate_by_key(vectors, ["vec_id"])


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: Metric = "inner_product",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Each query's `k` best candidates, or all if fewer: `query_id`, `rank` from 1, `vec_id` and `score`.

    Both sides are as `quantize` returns them. The score is the inner product, or the negated squared
    distance; one that no long can hold is the nearest long. Ties go to the smaller id, and no query finds
    its own id. Vectors shorter than others count as padded with zeros. Runs jobs when called.
    """
    require_at_least(1, k=k, block_components=block_components)
    if metric not in get_args(Metric):
        raise ValueError(f"metric must be one of {get_args(Metric)}, not {metric!r}")
    prepare_workers(queries.sparkSession)
    query_blocks, candidate_blocks = (
        _block_count(side, block_components) for side in (queries, candidates)
    )
    queries = queries.select(
        "vec_id", "vector", _block_id(query_blocks).alias("query_block")
    )
    candidates = candidates.select(
        "vec_id", "vector", _block_id(candidate_blocks).alias("candidate_block")
    )
    ranked = partial(
        top_per_key, keys=["query_id"], order=[desc("score"), "vec_id"], n=k
    )
    nothing = ranked(create_local_df(queries.sparkSession, [], _MATCH_SCHEMA))

    def best_before(end: int) -> DataFrame:
        start = end // WAVE_GROWTH
        results = [
            materialize_result(partial(best_before, start)) if start else nothing
        ]
        asking = _with_score_threshold(queries, results[0], k).withColumn(
            "candidate_block", _explode_range(start, end - 1)
        )
        wave = candidates.filter(col("candidate_block").between(start, end - 1))
        at_once = CANDIDATE_COPIES * candidate_blocks // (end - start)
        for first in range(0, query_blocks, at_once):
            last = min(first + at_once, query_blocks) - 1
            some = asking.filter(col("query_block").between(first, last))
            found = _search_cells(
                some,
                wave.withColumn("query_block", _explode_range(first, last)),
                k,
                metric,
            )
            results.append(materialize(ranked(found)))
        return ranked(union_all(results))

    best = materialize_result(partial(best_before, candidate_blocks))
    return best.select("query_id", col("place").alias("rank"), "vec_id", "score")


@dataclass(frozen=True)
class Vectors:
    """Vectors with their squared norms and, coarse to fine, their scaled segment means and deviations."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "Vectors":
        doubles = values.astype(np.float64)
        levels = [
            _segment_statistics(doubles, length)
            for length in _segment_lengths(values.shape[1])
        ]
        return cls(ids, values, np.square(doubles).sum(axis=1), levels)

    def __getitem__(self, rows: slice) -> "Vectors":
        return Vectors(
            self.ids[rows],
            self.values[rows],
            self.norms[rows],
            [level[rows] for level in self.levels],
        )


def prune_candidates(
    queries: Vectors, candidates: Vectors, to_beat: np.ndarray, metric: Metric
) -> tuple[np.ndarray, ...]:
    """Rows of the query and candidate of each pair that no level of bounds keeps from beating the query's score."""
    rows = np.arange(len(queries.ids))
    columns = np.arange(len(candidates.ids))
    alive = queries.ids[:, None] != candidates.ids
    for asked, offered in zip(queries.levels, candidates.levels):
        norms = queries.norms[rows, None] + candidates.norms[columns]
        least_distance = (
            norms * (1 - _ROUNDING_TOLERANCE) - 2 * asked[rows] @ offered[columns].T
        )
        best_score = (
            -least_distance if metric == "euclidean" else (norms - least_distance) / 2
        )
        alive &= best_score >= to_beat[rows, None] + 1
        live_rows = alive.any(axis=1)
        live_columns = alive.any(axis=0)
        rows = rows[live_rows]
        columns = columns[live_columns]
        alive = alive[live_rows][:, live_columns]
    row, column = np.nonzero(alive)
    return rows[row], columns[column]


def _with_score_threshold(queries: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """Add `floor`, the score below which a candidate cannot be among a query's best any more."""
    floors = best.filter(col("place") == k).select(
        col("query_id").alias("vec_id"), col("score").alias("floor")
    )
    return queries.join(floors, "vec_id", "left").withColumn(
        "floor", coalesce("floor", lit(_LOWEST))
    )


def _search_cells(
    asking: DataFrame, offering: DataFrame, k: int, metric: Metric
) -> DataFrame:
    """Each query's best candidates in each cell, where one block of queries meets one of candidates."""
    cell = ["query_block", "candidate_block"]
    cells = (
        _realias_columns(asking)
        .groupBy(*cell)
        .cogroup(_realias_columns(offering).groupBy(*cell))
    )
    return cells.applyInArrow(
        lambda asked, offered: _search_cell(asked, offered, k, metric), _MATCH_SCHEMA
    )


def _search_cell(
    asked: pa.Table, offered: pa.Table, k: int, metric: Metric
) -> pa.Table:
    found = [(np.empty(0, np.int64),) * 3]
    if len(asked) and len(offered):
        sides = asked, offered.sort_by("vec_id")
        width = max(
            1, *(pc.max(pc.list_value_length(side["vector"])).as_py() for side in sides)
        )
        queries, candidates = (
            Vectors.of(side["vec_id"].to_numpy(), _to_matrix(side["vector"], width))
            for side in sides
        )
        floors = asked["floor"].to_numpy()
        for start in range(0, len(asked), _QUERY_TILE):
            tile = slice(start, start + _QUERY_TILE)
            found.append(
                _top_k_candidates(queries[tile], floors[tile], candidates, k, metric)
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*found)],
        ["query_id", "vec_id", "score"],
    )


def _top_k_candidates(
    queries: Vectors, floors: np.ndarray, candidates: Vectors, k: int, metric: Metric
) -> tuple[np.ndarray, ...]:
    """Go through the candidates by rising id, so that a later one has to beat the k-th score, not just equal it.

    Equalling the floor is enough, since that may have come with a greater id. The first tiles are small,
    since without a floor nothing can be pruned before a query has k scores.
    """
    rows = ids = scores = np.empty(0, np.int64)
    to_beat = np.where(floors > _LOWEST, floors - 1.0, -np.inf)
    start, size = 0, 2 * k
    while start < len(candidates.ids):
        tile = candidates[start : start + size]
        row, column = prune_candidates(queries, tile, to_beat, metric)
        score = _exact_scores(queries, tile, row, column, metric)
        good = score >= to_beat[row]
        rows, ids, scores = (
            np.concatenate(pair)
            for pair in (
                (rows, row[good]),
                (ids, tile.ids[column[good]]),
                (scores, score[good]),
            )
        )
        order = np.lexsort((ids, ~scores, rows))
        place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        last = order[place == k - 1]
        kept = order[place < k]
        to_beat[rows[last]] = scores[last]
        rows, ids, scores = rows[kept], ids[kept], scores[kept]
        start = start + size
        size = min(2 * size, _CANDIDATE_TILE)
    return queries.ids[rows], ids, scores


def _exact_scores(
    queries: Vectors, tile: Vectors, row: np.ndarray, column: np.ndarray, metric: Metric
) -> np.ndarray:
    may_overflow = 2 * (queries.norms.max() + tile.norms.max()) >= 2.0**62
    kind = object if may_overflow else np.int64
    scores = np.empty(len(row), np.int64)
    step = max(1, _PAIR_COMPONENTS // queries.values.shape[1])
    for start in range(0, len(row), step):
        pairs = slice(start, start + step)
        left = queries.values[row[pairs]].astype(kind, copy=False)
        right = tile.values[column[pairs]]
        terms = -((left - right) ** 2) if metric == "euclidean" else left * right
        scores[pairs] = np.clip(terms.sum(axis=1), _LOWEST, _HIGHEST)
    return scores


def _segment_lengths(width: int) -> list[int]:
    """About four segments at first, then four times as many at each level, down to pairs."""
    lengths = []
    length = 1 << max(0, width.bit_length() - 3)
    while length > 2:
        lengths.append(length)
        length //= 4
    return [*lengths, 2]


def _segment_statistics(values: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations, scaled so that the plain distance between two rows of them is the bound."""
    segments = np.pad(values, ((0, 0), (0, -values.shape[1] % length))).reshape(
        len(values), -1, length
    )
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    filled = ranges(
        np.arange(len(vectors)) * width, pc.list_value_length(vectors).to_numpy()
    )
    matrix.ravel()[filled] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _block_count(vectors: DataFrame, block_components: int) -> int:
    rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, math.ceil(rows * max(1, width or 0) / block_components))


def _block_id(count: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(count)).cast("int")


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _realias_columns(rows: DataFrame) -> DataFrame:
    """The same columns as new attributes, which a cogroup needs if both its sides stem from one table."""
    return rows.select(*(col(name).alias(name) for name in rows.columns))
