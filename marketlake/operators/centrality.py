"""PageRank on the product co-occurrence graph.

Two products have one edge per shared basket, but those edges are never built. Scores propagate
through a bipartite graph instead: each basket is a hub (`pot`) that sums its products' contributions
and sends the total back to each, so an iteration is linear in the number of basket items. Each
product also has a private hub with a negative weight, which cancels its contribution to itself.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import materialize, materialize_with_count
from marketlake.operators.skew import find_hot_keys
from marketlake.session import shuffle_partitions

# Number of iterations between lineage truncations.
_CHECKPOINT_INTERVAL = 5

# Up to this many rows per partition, use a shuffle hash join to avoid sorting in every iteration.
_HASH_JOIN_MAX_ROWS = 2_000_000


def basket_pagerank(
    sized_items: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each `product` with its `link_weight` and PageRank `score`, given the output of `with_basket_sizes`."""
    products, product_count = materialize_with_count(
        sized_items.groupBy("product")
        .agg(F.sum(col("size") - 1).alias("link_weight"), count("*").alias("baskets"))
        .withColumn("node", monotonically_increasing_id())
    )
    edges, edge_count = materialize_with_count(
        _build_bipartite_edges(sized_items, products)
    )
    join_on_node = _make_edge_joiner(edges, edge_count, "node")
    join_on_hub = _make_edge_joiner(edges, edge_count, "pot")

    initial_score = 1 / max(product_count, 1)
    new_score = (1 - damping) * initial_score + damping * F.sum(
        col("paid") * col("draws")
    )
    scores = products.select("node", lit(initial_score).alias("score"))
    for iteration in range(1, iterations + 1):
        hub_totals = (
            join_on_node(scores)
            .groupBy("pot")
            .agg(F.sum(col("score") / col("link_weight")).alias("paid"))
        )
        scores = join_on_hub(hub_totals).groupBy("node").agg(new_score.alias("score"))
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return products.join(scores, "node").select("product", "link_weight", "score")


def _build_bipartite_edges(sized_items: DataFrame, products: DataFrame) -> DataFrame:
    """Build the product-to-hub edges, using numeric ids to avoid shuffling strings in each iteration."""
    hubs = materialize(
        sized_items.select("basket")
        .distinct()
        .withColumn("pot", monotonically_increasing_id())
    )
    basket_edges = (
        sized_items.join(hubs, "basket")
        .join(products, "product")
        .withColumn("draws", lit(1))
    )
    correction_edges = products.withColumns(
        {"pot": -1 - col("node"), "draws": -col("baskets")}
    )
    columns = ["node", "pot", "link_weight", "draws"]
    return basket_edges.select(columns).union(correction_edges.select(columns))


def _make_edge_joiner(
    edges: DataFrame, edge_count: int, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins `edges` to totals per `key`, reshuffling the totals only if there is a hot key."""
    fits_in_memory = edge_count <= _HASH_JOIN_MAX_ROWS * shuffle_partitions(
        edges.sparkSession
    )
    strategy = "shuffle_hash" if fits_in_memory else "merge"
    if find_hot_keys(edges, edge_count, [key]) is None:
        return lambda totals: edges.join(totals.hint(strategy), key)
    return lambda totals: join_group_aggregates(
        edges, totals.hint(strategy), key, "inner"
    )
