"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a path of n edges needs about log n iterations. Each step is a per-node minimum and
a join, so a high-degree node is pre-aggregated and split like any other hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import materialize


def connected_components(raw_edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each `node` to its `component`, identified by its smallest node. That smallest node is omitted."""
    edges = materialize(
        raw_edges.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return join_group_aggregates(edges, min_neighbours, "low").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    child = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        join_group_aggregates(edges, min_neighbours, "high")
        .select(child.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    endpoints = edges.select(
        inline(
            array(
                struct(
                    col("high").alias("node"),
                    lit(1).alias("parents"),
                    lit(0).alias("children"),
                ),
                struct(
                    col("low").alias("node"),
                    lit(0).alias("parents"),
                    lit(1).alias("children"),
                ),
            )
        )
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("parents") + F.max("children")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).isEmpty()
