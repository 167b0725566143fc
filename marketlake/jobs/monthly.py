"""Tables partitioned by purchase month, where a batch of order exports rewrites only the affected partitions.

Most updates are to recent orders, so only a small part of a long history is rewritten.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    lit,
    struct,
    when,
)

from marketlake.functions.numbers import sum_or_zero
from marketlake.functions.status import is_delivered
from marketlake.functions.times import as_date, timestamp_literal
from marketlake.operators.frames import union_all
from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import materialize, scratch_scope
from marketlake.operators.ranking import max_row_per_key
from marketlake.plans.item_details import order_items_detailed
from marketlake.plans.order_changes import (
    UPDATE_ORDER,
    latest_updates,
    updated_order_ids,
)
from marketlake.plans.sales import PURCHASED_AT
from marketlake.sources.database import Database, open_database
from marketlake.sources.market import Market, read_market
from marketlake.sources.schemas import BIGINT, ORDERS, TEXT, TIME

ITEMS_BY_MONTH = "order_items_by_month"
MONTH_COLUMN = "purchase_month"

# Merge state stored with each order and hidden from readers: its source export, whether it was `inserted`
# by an export, and its previous customer IDs.
_EXPORT_COLUMNS = [*UPDATE_ORDER, "record_text"]
_MERGE_STATE_COLUMNS = dict(zip(_EXPORT_COLUMNS, (TIME, BIGINT, TEXT))) | {
    "inserted": "boolean",
    "former_owners": "array<string>",
}


def merge_orders(
    lake: Database,
    updates: DataFrame,
    new_orders: DataFrame | None = None,
    notes: dict | None = None,
) -> None:
    """Append `new_orders` to the lake's `orders` table and upsert the exports in a single commit.

    An order's latest export overwrites all its rows, or is inserted as a placeholder until the order lands. Each row
    tracks its source export, so exports and orders may arrive in any order, and replaying a batch writes nothing. The
    first merge partitions the table by month. A full load resets the table, after which exports are merged again.
    """
    version = lake.current("orders")
    stored_df = _with_merge_state(lake.read_stored("orders"))
    updates = _with_merge_state(updates)
    new_orders = _with_merge_state(
        stored_df.limit(0) if new_orders is None else new_orders
    )
    with scratch_scope():
        matched_df = materialize(
            stored_df.join(
                updated_order_ids(updates.union(new_orders)), "order_id", "semi"
            )
        )
        changed_df = materialize(_merge_changed_orders(matched_df, updates, new_orders))
        if version.partition_by:
            _upsert_order_partitions(lake, "orders", matched_df, changed_df, notes)
            return
        merged_df = join_group_aggregates(
            stored_df, updated_order_ids(changed_df), "order_id", "anti"
        ).unionByName(changed_df)
        view = f"SELECT {', '.join(ORDERS.names)} FROM {{rows}}"
        folders = lake.stage("orders", _repartition_by_month(merged_df), MONTH_COLUMN)
        lake.commit(
            "orders",
            merged_df.schema,
            folders,
            MONTH_COLUMN,
            version.notes | (notes or {}),
            view,
        )


def get_order_customer_history(lake: Database) -> DataFrame:
    """Return each `order_id` in the lake with its current and all previous `customer_id` values."""
    customer_ids = array_append(coalesce("former_owners", array()), col("customer_id"))
    return _with_merge_state(lake.read_stored("orders")).select(
        "order_id", explode(customer_ids).alias("customer_id")
    )


def orders_upsert(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Upsert order exports into the lake, and return each order labeled as inserted, updated or unchanged."""
    market = read_market(spark, location)
    database = open_database(spark, lake)
    orders = market.orders
    if not database.exists("orders"):
        database.write("orders", orders)
    merge_orders(database, market.updates)
    current_df = database.read_stored("orders")

    order_struct = struct(*ORDERS.names)
    original_df = orders.select("order_id", order_struct.alias("original"))
    outcome = (
        when(col("original").isNull(), "inserted")
        .when(col("original") == order_struct, "unchanged")
        .otherwise("updated")
    )
    upserted_df = current_df.filter(col("update_id").isNotNull()).join(
        original_df, "order_id", "left"
    )
    columns = [*ORDERS.names, "update_id"]
    unchanged_df = current_df.filter(col("update_id").isNull()).select(
        *columns, lit("unchanged").alias("outcome")
    )
    return unchanged_df.unionByName(
        upserted_df.select(*columns, outcome.alias("outcome"))
    )


def store_items_by_month(lake: Database, market: Market) -> None:
    """Write the detailed order items, partitioned by purchase month."""
    lake.write(
        ITEMS_BY_MONTH,
        _repartition_by_month(order_items_detailed(market, _purchase_month())),
        partition_by=MONTH_COLUMN,
    )


def backfill_months(lake: Database, market: Market, batch: DataFrame) -> set[str]:
    """Recompute the item details of a batch's orders, and return the rewritten months of `ITEMS_BY_MONTH`."""
    items = join_group_aggregates(
        market.items, updated_order_ids(batch), "order_id", "semi"
    )
    filtered_market = market.replacing(
        order_headers=materialize(latest_updates(batch)), order_items=items
    )
    recomputed_df = materialize(
        order_items_detailed(filtered_market, _purchase_month())
    )
    return _upsert_order_partitions(
        lake, ITEMS_BY_MONTH, lake.read(ITEMS_BY_MONTH), recomputed_df
    )


def order_items_month_backfill(
    spark: SparkSession,
    location: str,
    lake: str | None = None,
    since: str = "2024-01-01 00:00:00",
) -> DataFrame:
    """Create the monthly table if missing, apply exports made at or after `since`, and summarize each month."""
    market = read_market(spark, location)
    database = open_database(spark, lake)
    if not database.exists(ITEMS_BY_MONTH):
        store_items_by_month(database, market)
    rewritten_months = backfill_months(
        database,
        market,
        market.updates.filter(col("exported_at") >= timestamp_literal(since)),
    )
    return (
        database.read(ITEMS_BY_MONTH)
        .groupBy(MONTH_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count_if(is_delivered()).alias("delivered_rows"),
            sum_or_zero("price").alias("amount"),
        )
        .withColumn("rewritten", col(MONTH_COLUMN).isin(rewritten_months))
    )


def _merge_changed_orders(
    matched_df: DataFrame, updates: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Return all post-merge rows of the changed orders. `matched_df` holds the stored rows of orders that may change."""
    stored_exports = matched_df.dropna(subset="update_id").withColumn(
        "is_stored", lit(True)
    )
    latest_exports = max_row_per_key(
        union_all([stored_exports, updates]),
        ["order_id"],
        [*_EXPORT_COLUMNS, "is_stored"],
    )
    latest_exports = latest_exports.select(
        "order_id", "is_stored", struct(*matched_df.columns).alias("export")
    )
    order_flags = (
        union_all([matched_df, new_orders.withColumn("arrives", lit(True))])
        .groupBy("order_id")
        .agg(
            bool_or("arrives").alias("arrives"),
            bool_or(col("inserted").isNull()).alias("has_landed"),
        )
    )
    changed_orders = materialize(
        order_flags.join(latest_exports, "order_id", "full").filter(
            col("arrives") | col("is_stored").isNull()
        )
    )

    target_df = (
        matched_df.union(new_orders)
        .join(changed_orders, "order_id")
        .filter(col("inserted").isNull() | ~col("has_landed"))
    )
    customer_ids = array_union(coalesce("former_owners", array()), array("customer_id"))
    updated_row = (
        col("export")
        .withField("inserted", col("inserted"))
        .withField("former_owners", customer_ids)
    )
    inserted_df = changed_orders.filter(col("has_landed").isNull()).select(
        col("export").withField("inserted", lit(True))
    )
    return (
        target_df.select(
            coalesce(updated_row, struct(*matched_df.columns)).alias("row")
        )
        .union(inserted_df)
        .select("row.*")
    )


def _with_merge_state(orders: DataFrame) -> DataFrame:
    """Align orders or exports to the merged table's schema, filling missing merge state columns with nulls."""
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in _MERGE_STATE_COLUMNS.items()
        if name not in orders.columns
    }
    return orders.withColumns(missing_columns).select(
        *ORDERS.names, *_MERGE_STATE_COLUMNS, _purchase_month()
    )


def _upsert_order_partitions(
    lake: Database,
    table: str,
    stored_df: DataFrame,
    changed_df: DataFrame,
    notes: dict | None = None,
) -> set[str]:
    """Upsert `changed_df` by order and return the rewritten months. `stored_df` must include all rows being replaced.

    The orders' old and new month partitions are replaced atomically; no other partition's files are touched.
    """
    order_ids = updated_order_ids(changed_df)
    replaced_df = join_group_aggregates(stored_df, order_ids, "order_id", "semi")
    months = {
        row[MONTH_COLUMN]
        for row in replaced_df.select(MONTH_COLUMN)
        .union(changed_df.select(MONTH_COLUMN))
        .distinct()
        .collect()
    }
    if months or notes:
        unchanged_df = join_group_aggregates(
            lake.read_stored(table).filter(col(MONTH_COLUMN).isin(months)),
            order_ids,
            "order_id",
            "anti",
        )
        lake.replace_partitions(
            table,
            _repartition_by_month(unchanged_df.unionByName(changed_df)),
            months,
            notes,
        )
    return months


def _purchase_month() -> Column:
    return coalesce(
        date_format(as_date(PURCHASED_AT), "yyyy-MM"), lit("unknown")
    ).alias(MONTH_COLUMN)


def _repartition_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month to write evenly sized files instead of one small file per month per task."""
    return df.hint("rebalance", MONTH_COLUMN)
