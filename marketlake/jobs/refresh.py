"""Incrementally refresh the seller and customer tables from later order exports, without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlake.jobs.monthly import get_order_customer_history
from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import materialize
from marketlake.plans.customer_experience import customer_experience
from marketlake.plans.order_changes import (
    filter_by_accounts,
    find_affected_accounts,
    updated_order_ids,
    apply_order_updates,
)
from marketlake.plans.seller_scorecard import sellers_performance
from marketlake.sources.database import Database, open_database
from marketlake.sources.market import Market, read_market

SCORECARD_TABLE = "sellers_performance"
CUSTOMER_TABLE = "customer_experience"


def replace_rows(
    lake: Database, table: str, keys: DataFrame, replacement_df: DataFrame
) -> DataFrame:
    """Replace rows matching the distinct `keys` with `replacement_df`, and return the table with a `refreshed` flag."""
    unchanged_df = lake.read(table).join(keys, keys.columns, "anti")
    stored_df = lake.write(table, unchanged_df.unionByName(replacement_df))
    return stored_df.join(
        keys.withColumn("refreshed", lit(True)), keys.columns, "left"
    ).fillna({"refreshed": False})


def refresh_scorecard(
    lake: Database, market: Market, changed_orders: DataFrame
) -> DataFrame:
    """Recompute the sellers with items in `changed_orders` from `market`, leaving all other rows unchanged."""
    affected_sellers = materialize(
        join_group_aggregates(
            market.items, updated_order_ids(changed_orders), "order_id", "semi"
        )
        .select("seller_id")
        .distinct()
    )
    filtered_market = market.replacing(
        sellers=market.sellers.join(affected_sellers, "seller_id", "semi"),
        order_items=materialize(
            market.items.join(affected_sellers, "seller_id", "semi")
        ),
    )
    return replace_rows(
        lake, SCORECARD_TABLE, affected_sellers, sellers_performance(filtered_market)
    )


def sellers_performance_refresh(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Create the scorecard table if missing, then refresh it from the order exports."""
    market = read_market(spark, location, every_copy=True)
    database = open_database(spark, lake)
    if not database.exists(SCORECARD_TABLE):
        database.write(SCORECARD_TABLE, sellers_performance(market))
    return refresh_scorecard(database, apply_order_updates(market), market.updates)


def customer_experience_refresh(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Create the customer table if missing, then recompute the accounts affected by the order exports."""
    market = read_market(spark, location, every_copy=True)
    database = open_database(spark, lake)
    if not database.exists(CUSTOMER_TABLE):
        database.write(CUSTOMER_TABLE, customer_experience(market))
    order_customers = (
        market.orders
        if market.has_unique_parents
        else get_order_customer_history(Database(spark, location))
    )
    affected_accounts = find_affected_accounts(order_customers, market.updates)
    recomputed_df = customer_experience(
        filter_by_accounts(apply_order_updates(market), affected_accounts)
    )
    return replace_rows(database, CUSTOMER_TABLE, affected_accounts, recomputed_df)
