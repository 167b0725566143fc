"""Upserts of incremental order updates, each of which replaces the entire order row."""

from pyspark.sql import DataFrame

from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import materialize
from marketlake.operators.ranking import max_row_per_key
from marketlake.sources.market import Market

# Sort key for an order's updates: the update with the highest values is the latest.
UPDATE_ORDER = ["exported_at", "update_id"]


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, breaking ties by `record_text` when that column is present."""
    return max_row_per_key(
        updates, ["order_id"], [*UPDATE_ORDER, *{"record_text"} & {*updates.columns}]
    )


def updated_order_ids(updates: DataFrame) -> DataFrame:
    return updates.select("order_id").distinct()


def apply_order_updates(market: Market) -> Market:
    """Return the market with the latest updates upserted. Duplicates are all updated; new orders are inserted once."""
    unchanged_orders = join_group_aggregates(
        market.orders, updated_order_ids(market.updates), "order_id", "anti"
    )
    upserts = latest_updates(market.updates).select(market.orders.columns)
    if not market.has_unique_parents:
        existing_ids = market.orders.select("order_id")
        upserts = join_group_aggregates(
            existing_ids, upserts, "order_id", "inner"
        ).union(upserts.join(existing_ids, "order_id", "anti"))
    return market.replacing(order_headers=unchanged_orders.unionByName(upserts))


def find_affected_accounts(order_owners: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the accounts linked to an updated order in either input, materialized for reuse across joins."""
    previous_owners = order_owners.join(
        updated_order_ids(updates), "order_id", "semi"
    ).select("customer_id")
    return materialize(previous_owners.union(updates.select("customer_id")).distinct())


def filter_by_accounts(market: Market, accounts: DataFrame) -> Market:
    """Return the market with customers and orders filtered to the given accounts."""
    return market.replacing(
        customers=market.customers.join(accounts, "customer_id", "semi"),
        order_headers=market.orders.join(accounts, "customer_id", "semi"),
    )
