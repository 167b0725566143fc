"""Bucket a large market by order once, for reuse by all the analytical tables built from it.

Each table joins and groups the same rows by order. Built separately, each reshuffles those rows, which widen
with every parent join. With matching buckets, an order's rows are co-located in every plan without a shuffle.
"""

import math
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count_if,
    lit,
    octet_length,
    when,
    xxhash64,
)

from marketlake.operators.lineage import materialize, scratch_scope
from marketlake.operators.skew import has_hot_key
from marketlake.plans.products import clean_products
from marketlake.session import new_scratch_folder
from marketlake.sources.market import Market
from marketlake.sources.schemas import EXTRACT_TABLES
from marketlake.steps import run_in_parallel

# Minimum item count for bucketing. Below it, writing the buckets costs more than the shuffles it saves.
BUCKETED_FROM_SETTING = "spark.marketlake.bucketedFromItems"
BUCKETED_FROM_ITEMS = 2_000_000

ITEMS_PER_BUCKET = 400_000

# Broadcast sellers up to this in-memory size to avoid shuffling the widest rows.
BROADCAST_BYTES = 192 << 20
_ROW_OVERHEAD_BYTES = 64

# Each task writes one file per bucket. Above this bucket count, repartition first so each bucket gets a single file.
_DIRECT_BUCKETS = 200


class _BucketCache:
    """Cache of bucketed DataFrames for one `keeping_buckets` block. Each is written once per set of sources."""

    def __init__(self, cleanup: ExitStack):
        self._cleanup = cleanup
        self._stored: dict[tuple, DataFrame] = {}

    def get(
        self,
        name: str,
        sources: list[DataFrame],
        build_df: Callable[[], DataFrame],
        bucket_key: str,
        count: int,
    ) -> DataFrame:
        cache_key = (name, bucket_key, count, *sources)
        if cache_key not in self._stored:
            folder = new_scratch_folder(sources[0].sparkSession)
            self._cleanup.callback(folder.release)
            with scratch_scope():
                self._stored[cache_key] = _materialize_bucketed(
                    build_df(), f"{folder.path}/{name}", bucket_key, count
                )
        return self._stored[cache_key]


_bucket_cache: ContextVar[_BucketCache | None] = ContextVar(
    "kept_buckets", default=None
)


def sellers_with_match_marker(market: Market) -> DataFrame:
    """Return sellers with `seller_id` copied to `known_seller`, which is null for unmatched rows of an outer join."""
    if "sellers" in market.prepared:
        return market.prepared["sellers"]
    return market.sellers.withColumn("known_seller", col("seller_id"))


def items_with_parents(market: Market) -> DataFrame:
    """Left join items to cleaned products and to sellers, including the `known_seller` marker."""
    if "order_items" in market.prepared:
        return market.prepared["order_items"]
    items_with_products = market.items.join(
        clean_products(market.products), "product_id", "left"
    )
    return items_with_products.join(
        sellers_with_match_marker(market), "seller_id", "left"
    )


def orders_with_customers(market: Market) -> DataFrame:
    """Left join orders to customers. `known_customer` is null when no account matches."""
    if "order_headers" in market.prepared:
        return market.prepared["order_headers"]
    customers = market.customers.withColumn("known_customer", col("customer_id"))
    return market.orders.join(customers, "customer_id", "left")


def lone_reviews(market: Market) -> Column:
    """Return an aggregate that counts singleton reviews, whose ids occur once and were nulled during bucketing.

    The distinct review count is this value plus the number of distinct remaining ids.
    """
    return (count_if("is_lone") if market.is_bucketed else lit(0)).alias("lone_reviews")


@contextmanager
def keeping_buckets() -> Iterator[_BucketCache]:
    """Share bucketed tables among the builds this thread starts inside the block, and delete them on exit.

    A market derived from an earlier one via `replacing` rewrites only what depends on the replaced tables.
    """
    with ExitStack() as cleanup:
        if not _bucket_cache.get():
            cleanup.callback(
                _bucket_cache.reset, _bucket_cache.set(_BucketCache(cleanup))
            )
        yield _bucket_cache.get()


@contextmanager
def bucketed_by_order(market: Market, inputs: Collection[str]) -> Iterator[Market]:
    """Yield a market bucketed by order, for building analytical tables that read the lake tables in `inputs`.

    Its reviews retain only order ids, scores and the review ids that `lone_reviews` does not count. Its files are
    deleted when this block exits, or when an enclosing `keeping_buckets` does. A small market is yielded unchanged,
    as is one with a hot order: a shuffle can split a hot key, but a bucket cannot.
    """
    tables = [
        "order_headers",
        *(
            name
            for name in ("order_items", "order_payments", "order_reviews")
            if name in inputs
        ),
    ]
    num_buckets = (
        _bucket_count(market)
        if {"order_items", "products", "sellers", "customers"} <= {*inputs}
        else 0
    )
    if not num_buckets or any(
        run_in_parallel(market.items.sparkSession, tables, market.has_hot_order)
    ):
        yield market
        return
    with keeping_buckets() as cache:
        yield _build_bucketed_market(market, tables, cache, num_buckets)


def _bucket_count(market: Market) -> int:
    """Return a bucket count that keeps buckets small and uses every core, or 0 for a small market."""
    spark = market.items.sparkSession
    item_count = market.items.count()
    if item_count < int(
        spark.conf.get(BUCKETED_FROM_SETTING, str(BUCKETED_FROM_ITEMS))
    ):
        return 0
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(item_count / ITEMS_PER_BUCKET / cores) * cores


def _build_bucketed_market(
    source_market: Market, tables: list[str], cache: _BucketCache, num_buckets: int
) -> Market:
    market = _drop_extra_columns(source_market)
    spark = source_market.items.sparkSession

    def get_or_create_bucketed(
        name: str,
        sources: list[str],
        build_df: Callable[[], DataFrame],
        bucket_key: str = "order_id",
    ) -> DataFrame:
        return cache.get(
            name,
            [source_market.table(source) for source in sources],
            build_df,
            bucket_key,
            num_buckets,
        )

    def bucket_by_account(name: str) -> tuple[str, DataFrame]:
        return name, get_or_create_bucketed(
            name, [name], lambda: market.table(name), "customer_id"
        )

    # Compressed columnar files are about half the size of shuffle data, so the order-customer join is bucketed too.
    account_tables = (
        []
        if has_hot_key(market.orders, ["customer_id"])
        else ["order_headers", "customers"]
    )
    bucketed_by_account = dict(
        run_in_parallel(spark, account_tables, bucket_by_account)
    )
    hinted_market = market.replacing(
        sellers=_broadcast_if_small(market.sellers), **bucketed_by_account
    )
    prepared = {"sellers": sellers_with_match_marker(hinted_market)}
    joins = {
        "order_items": (items_with_parents, ["products", "sellers"]),
        "order_headers": (orders_with_customers, ["customers"]),
    }

    def bucket_table(name: str) -> DataFrame:
        rows = market.table(name)
        if name in joins:
            join_parents, parent_tables = joins[name]
            prepared[name] = get_or_create_bucketed(
                f"{name}_joined",
                [name, *parent_tables],
                lambda: join_parents(hinted_market),
            )
            # If the outer join did not fan out, the original table can be projected from its result.
            if market.has_unique_parents or prepared[name].count() == rows.count():
                return prepared[name].select(rows.columns)
        return get_or_create_bucketed(
            name,
            [name],
            lambda: (
                _drop_singleton_review_ids(rows) if name == "order_reviews" else rows
            ),
        )

    bucketed_market = market.replacing(
        customers=hinted_market.customers,
        **dict(zip(tables, run_in_parallel(spark, tables, bucket_table))),
    )
    bucketed_market.prepared, bucketed_market.account_buckets = prepared, (
        num_buckets if bucketed_by_account else 0
    )
    return bucketed_market


def _drop_singleton_review_ids(reviews: DataFrame) -> DataFrame:
    """Null and flag review ids with a unique hash. Colliding ids are kept, which costs space but changes no count."""
    hashed_df = reviews.withColumn("id_hash", xxhash64("review_id"))
    duplicate_hashes = materialize(
        hashed_df.groupBy("id_hash").count().filter("count > 1")
    )
    is_singleton = col("review_id").isNotNull() & col("count").isNull()
    return hashed_df.join(
        _broadcast_if_small(duplicate_hashes), "id_hash", "left"
    ).select(
        when(~is_singleton, col("review_id")).alias("review_id"),
        "order_id",
        "review_score",
        is_singleton.alias("is_lone"),
    )


def _drop_extra_columns(market: Market) -> Market:
    """Drop columns outside the extract schemas. No plan reads them, and their names could clash in a saved join."""

    def read_table(name: str) -> DataFrame:
        rows = market.table(name)
        return rows.select(
            [
                column
                for column in rows.columns
                if column.lower() in EXTRACT_TABLES[name].names
            ]
        )

    return Market(read_table, market.has_unique_parents)


def _materialize_bucketed(
    rows: DataFrame, folder: str, bucket_key: str, num_buckets: int
) -> DataFrame:
    """Write `rows` as a bucketed table and read it back.

    Spark reads bucket metadata only from the catalog. The DataFrame retains it, so the entry is dropped immediately.
    """
    spark = rows.sparkSession
    name = f"order_buckets_{uuid.uuid4().hex}"
    output_df = (
        rows.repartition(num_buckets, bucket_key)
        if num_buckets > _DIRECT_BUCKETS
        else rows
    )
    try:
        output_df.write.bucketBy(num_buckets, bucket_key).saveAsTable(
            name, format="parquet", path=folder
        )
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return rows
    [estimated_bytes] = rows.agg(
        F.sum(octet_length(concat_ws("", *rows.columns)) + _ROW_OVERHEAD_BYTES)
    ).first()
    return broadcast(rows) if (estimated_bytes or 0) <= BROADCAST_BYTES else rows
