"""Exact distinct counts across two hops, such as a seller's reviews by way of their orders.

The middle key may be crowded on both sides: an order with many sellers and many reviews. Joining
on it would pair them all, so each source sets its most crowded key aside and counts it by size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marketlake.operators.lineage import materialize
from marketlake.operators.ranking import max_row_per_key

# A key with up to this many targets is never set aside, and is joined in one piece.
CROWD = 64


def count_reachable_targets(
    starts: DataFrame, ends: DataFrame, source: str, via: str, target: str
) -> DataFrame:
    """Per `source` that gets anywhere, the number of distinct targets `reached`. Runs a job when called.

    `starts` holds each pair of `source` and `via` once. `ends` leads on from `via` to `target`.
    """
    starts = starts.select(source, via).dropna()
    ends = ends.select(via, target).dropna()
    if find_high_fanout_keys(ends, via).isEmpty():
        return (
            starts.join(ends, via)
            .groupBy(source)
            .agg(count_distinct(target).alias("reached"))
        )

    ends = materialize(ends.distinct())
    crowds = materialize(find_high_fanout_keys(ends, via))
    aside = select_excluded_keys(starts, crowds, source, via)
    searched = starts.join(aside, [source, via], "anti").join(crowds, via, "left")
    elsewhere = (
        salted_join(searched, ends.join(crowds, via, "left"), via, target)
        .select(source, target)
        .distinct()
        .join(aside, source, "left")
        .join(ends.join(crowds, via, "semi"), [via, target], "anti")
    )
    return (
        elsewhere.select(source, lit(1).alias("size"))
        .unionByName(aside.select(source, "size"))
        .groupBy(source)
        .agg(F.sum("size").alias("reached"))
    )


def find_high_fanout_keys(ends: DataFrame, via: str) -> DataFrame:
    """Each `via` with more than `CROWD` rows, and its `size`."""
    return ends.groupBy(via).agg(count("*").alias("size")).filter(col("size") > CROWD)


def select_excluded_keys(
    starts: DataFrame, crowds: DataFrame, source: str, via: str
) -> DataFrame:
    """The largest of `crowded_keys` that each source leads to, stored for use in several joins."""
    return materialize(
        max_row_per_key(starts.join(crowds, via), [source], ["size", via])
    )


def salted_join(starts: DataFrame, ends: DataFrame, via: str, target: str) -> DataFrame:
    """Join on `via`, with the work of a crowded key spread over tasks.

    Both sides carry the key's number of targets as `size`, which may be null where it is no crowd.
    The targets are cut into slices of about `CROWD`, each a join key of its own.
    """
    slices = ceil(coalesce("size", lit(1)) / CROWD)
    left = starts.withColumn("_slice", explode(sequence(lit(0), slices - 1))).drop(
        "size"
    )
    right = ends.withColumn("_slice", pmod(xxhash64(target), slices)).drop("size")
    return left.join(right, [via, "_slice"]).drop("_slice")
