"""Recommend products that a buyer has not purchased yet.

Candidates for each person come from three rankings: market-wide best sellers, best sellers of the
seller they last bought from, and products others bought immediately before or after their last
product. A product's score is its sales divided by the combined sales of the top ten products, plus
the highest bonus it earns for its share of a personalized ranking. Normalizing by the top ten keeps
the two terms comparable regardless of the catalogue's long tail.

No product self-join is needed, and the result is the exact top N under that score: each ranking is
read to a depth of N plus the number of products the person already owns, capped at its length.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from marketlake.functions.numbers import zero_if_null
from marketlake.functions.times import timestamp_literal
from marketlake.models.training import TRAIN_TEST_CUTOFF
from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import materialize, materialize_with_metrics
from marketlake.operators.ranking import top_per_key
from marketlake.operators.running import (
    group_count,
    previous_non_null,
    running_count,
    with_window_measures,
)
from marketlake.plans.sales import PERSON_ID, PURCHASED_AT, with_person
from marketlake.sources.market import Market, read_market

# Bonus for a 100% share of each ranking type, tuned on the six months before the cutoff.
RANKING_WEIGHTS = {"market": 0.0, "seller": 0.5, "product": 0.9}

# Pseudo-count added to each ranking's purchase total to down-weight rankings with little data.
RANKING_SHRINKAGE = 20

# Approximate maximum number of candidates ranked by a single task.
CANDIDATES_PER_TASK = 750_000

# Rankings are joined to buyers in pages of this many rows.
_PAGE_SIZE = 32
_RANKING_KEY = ["kind", "subject"]


def purchases_before(market: Market, cutoff: str) -> DataFrame:
    """Return distinct (person, time, product, seller) rows from orders of any status placed before `cutoff`."""
    orders = with_person(
        market.orders.filter(col(PURCHASED_AT) < timestamp_literal(cutoff)), market
    )
    items = market.items.dropna(subset="product_id")
    return (
        items.join(orders, "order_id")
        .select(PERSON_ID, PURCHASED_AT, "product_id", "seller_id")
        .distinct()
    )


def recommend(purchases: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` products each person has not purchased, or fewer if no more exist."""
    # Upper bound on candidate rows per person: their purchases plus the top rows of each of their rankings.
    candidate_bound = col("purchases") + len(RANKING_WEIGHTS) * (
        col("purchases") + places
    )
    history, total_candidates, max_per_person = materialize_with_metrics(
        with_window_measures(
            purchases,
            [PERSON_ID],
            [PURCHASED_AT, "product_id", "seller_id"],
            product_before=previous_non_null("product_id"),
            purchase_no=running_count(),
            purchases=group_count(),
        ),
        zero_if_null(F.sum(when(col("purchase_no") == 1, candidate_bound))),
        zero_if_null(F.max(candidate_bound)),
    )
    owned_counts = history.groupBy(PERSON_ID).agg(
        count_distinct("product_id").alias("products_owned")
    )
    last_purchases = history.filter(col("purchase_no") == col("purchases")).join(
        owned_counts, PERSON_ID
    )
    raw_candidates = _generate_candidates(
        last_purchases, _build_rankings(history), places
    )
    candidates_and_owned = raw_candidates.unionByName(
        history.select(PERSON_ID, "product_id"), allowMissingColumns=True
    )
    candidates = (
        _repartition_by_person(candidates_and_owned, total_candidates, max_per_person)
        .groupBy(PERSON_ID, "product_id")
        .agg(
            F.max("score").alias("score"), bool_or(col("score").isNull()).alias("owned")
        )
        .filter(~col("owned"))
    )
    top_products = top_per_key(
        candidates, [PERSON_ID], [desc("score"), "product_id"], places
    )
    return top_products.select(PERSON_ID, "place", "product_id")


def _repartition_by_person(
    candidates: DataFrame, total_candidates: int, max_per_person: int
) -> DataFrame:
    """Repartition by person so deduplication and ranking share a shuffle, unless one person would overload a task."""
    if max_per_person > CANDIDATES_PER_TASK:
        return candidates
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    return candidates.repartition(
        max(cores, math.ceil(total_candidates / CANDIDATES_PER_TASK)), PERSON_ID
    )


def _ranking_struct(kind: str, subject: Column, *extra_fields: Column) -> Column:
    return struct(lit(kind).alias("kind"), subject.alias("subject"), *extra_fields)


def _build_rankings(history: DataFrame) -> DataFrame:
    """Build every ranking in full, with each product's `score` and rank (`chart_place`)."""
    product = col("product_id")
    previous_product = col("product_before")
    entries = array(
        _ranking_struct("market", lit(""), product),
        _ranking_struct("seller", col("seller_id"), product),
        _ranking_struct("product", previous_product, product),
        _ranking_struct("product", product, previous_product.alias("product_id")),
    )
    counts = materialize(
        history.select(inline(entries))
        .dropna()
        .groupBy(*_RANKING_KEY, "product_id")
        .agg(count("*").alias("votes"))
    )
    totals = counts.groupBy(*_RANKING_KEY).agg(F.sum("votes").alias("chart_votes"))
    popularity = counts.filter(col("kind") == "market").select(
        "product_id", col("votes").alias("sold")
    )
    top_ten_sales = (
        popularity.orderBy(desc("sold")).limit(10).agg(F.sum("sold")).scalar()
    )
    weight = coalesce(
        *(when(col("kind") == kind, value) for kind, value in RANKING_WEIGHTS.items())
    )
    score = col("sold") / top_ten_sales + weight * col("votes") / (
        col("chart_votes") + RANKING_SHRINKAGE
    )
    scored = join_group_aggregates(counts, totals, _RANKING_KEY).join(
        popularity, "product_id"
    )
    return materialize(
        with_window_measures(
            scored.select(*_RANKING_KEY, "product_id", score.alias("score")),
            _RANKING_KEY,
            [desc("score"), "product_id"],
            chart_place=running_count(),
        )
    )


def required_ranking_pages(
    last_purchases: DataFrame, rankings: DataFrame, places: int
) -> DataFrame:
    """Return one row per `page` needed to read each person's three rankings to `depth`."""
    ranking_keys = array(
        _ranking_struct("market", lit("")),
        _ranking_struct("seller", col("seller_id")),
        _ranking_struct("product", col("product_id")),
    )
    lookups = last_purchases.select(
        PERSON_ID, (col("products_owned") + places).alias("depth"), inline(ranking_keys)
    )
    multi_page_rankings = (
        rankings.filter(col("chart_place") > _PAGE_SIZE)
        .groupBy(*_RANKING_KEY)
        .agg(F.max("chart_place").alias("length"))
    )
    extra_pages = join_group_aggregates(
        lookups.filter(col("depth") > _PAGE_SIZE),
        multi_page_rankings,
        _RANKING_KEY,
        "inner",
    ).select(
        *lookups.columns,
        explode(sequence(lit(2), ceil(least("depth", "length") / _PAGE_SIZE))).alias(
            "page"
        ),
    )
    return lookups.withColumn("page", lit(1)).union(extra_pages)


def _generate_candidates(
    last_purchases: DataFrame, rankings: DataFrame, places: int
) -> DataFrame:
    """Return the top products and their scores from each person's three rankings."""
    lookups = required_ranking_pages(last_purchases, rankings, places)
    pages = rankings.withColumn("page", ceil(col("chart_place") / _PAGE_SIZE))

    # Broadcast the market ranking's first page: every person joins to it, and it has at most `_PAGE_SIZE` rows.
    join_keys = [*_RANKING_KEY, "page"]
    is_first_market_page = (col("kind") == "market") & (col("page") == 1)
    common = lookups.filter(is_first_market_page).join(
        broadcast(pages.filter(is_first_market_page)), join_keys
    )
    personalized = lookups.filter(~is_first_market_page).join(pages, join_keys)
    candidates = common.unionByName(personalized).filter(
        col("chart_place") <= col("depth")
    )
    return candidates.select(PERSON_ID, "product_id", "score")


def product_recommendations(
    spark: SparkSession,
    location: str,
    cutoff: str = TRAIN_TEST_CUTOFF,
    places: int = 10,
) -> DataFrame:
    """Return `places` ranked recommendations per buyer, using only purchases made before `cutoff`."""
    return recommend(purchases_before(read_market(spark, location), cutoff), places)
