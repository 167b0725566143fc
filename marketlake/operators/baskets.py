"""Product co-occurrence in baskets, without enumerating the pairs in the largest baskets.

Both public functions take `basket_items`, with one row per `basket` and `product`. Pair generation
is quadratic in basket size, so each product's largest baskets are excluded from the self-join.
Candidate pairs come from its remaining baskets and are then looked up in the excluded ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    size,
)

from marketlake.operators import reach
from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import materialize
from marketlake.operators.ranking import top_per_key


def with_basket_sizes(basket_items: DataFrame) -> DataFrame:
    """Add each basket's `size`, keep baskets with at least two products, and materialize the result."""
    sizes = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return materialize(join_group_aggregates(basket_items, sizes, "basket", "inner"))


def frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs (`product` < `partner`) found in at least `min_baskets` baskets, with the exact count `shared`.

    Uses prefix filtering: both products are in at least `min_baskets - 1` baskets that rank above
    their smallest shared basket by size, so excluding that many per product never misses a pair.
    """
    sized_items = with_basket_sizes(basket_items)
    large_baskets = materialize(sized_items.filter(col("size") > reach.CROWD))
    excluded = top_per_key(
        large_baskets, ["product"], [desc("size"), "basket"], min_baskets - 1
    ).select("basket", "product")
    candidates = materialize(
        _with_excluded_baskets(
            _pair_counts(sized_items.join(excluded, ["basket", "product"], "anti")),
            excluded,
        ).filter(col("shared") + size("unsearched") >= min_baskets)
    )
    excluded_matches = (
        candidates.select("product", "partner", explode("unsearched").alias("basket"))
        .join(large_baskets, ["basket", "product"], "semi")
        .join(
            large_baskets.withColumnRenamed("product", "partner"),
            ["basket", "partner"],
            "semi",
        )
        .select("product", "partner", lit(1).alias("shared"))
    )
    return (
        candidates.drop("unsearched")
        .unionByName(excluded_matches)
        .groupBy("product", "partner")
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= min_baskets)
    )


def _pair_counts(sized_items: DataFrame) -> DataFrame:
    return (
        reach.salted_join(
            sized_items,
            sized_items.withColumnRenamed("product", "partner"),
            "basket",
            "partner",
        )
        .filter(col("product") < col("partner"))
        .groupBy("product", "partner")
        .agg(count("*").alias("shared"))
    )


def _with_excluded_baskets(pairs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Add `unsearched`, a small array of the baskets excluded for either product in the pair."""
    product_baskets = excluded.groupBy("product").agg(
        collect_list("basket").alias("aside")
    )
    partner_baskets = product_baskets.withColumnsRenamed(
        {"product": "partner", "aside": "partner_aside"}
    )
    empty_array = array().cast(product_baskets.schema["aside"].dataType)
    excluded_baskets = array_union(
        coalesce("aside", empty_array), coalesce("partner_aside", empty_array)
    )
    joined = join_group_aggregates(
        join_group_aggregates(pairs, product_baskets, "product"),
        partner_baskets,
        "partner",
    )
    return joined.select(*pairs.columns, excluded_baskets.alias("unsearched"))
