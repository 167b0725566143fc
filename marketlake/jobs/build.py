"""Build the analytical tables in the lake."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from marketlake.operators.frames import union_all
from marketlake.plans.customer_experience import (
    customer_experience,
    customer_experience_by_person,
)
from marketlake.plans.item_details import order_items_detailed
from marketlake.plans.order_buckets import bucketed_by_order
from marketlake.plans.paid_orders import paid_orders, paid_orders_strict
from marketlake.plans.seller_scorecard import (
    sellers_performance,
    sellers_performance_exact,
)
from marketlake.quality.measures import total_amount
from marketlake.quality.readiness import InputNotReadyError
from marketlake.sources.catalog import Catalog
from marketlake.sources.database import Database, open_database
from marketlake.sources.market import Market, read_market
from marketlake.steps import Retry, run_in_parallel

TableBuilder = Callable[[Market], DataFrame]

ANALYTICAL_TABLES: dict[str, TableBuilder] = {
    "paid_orders": paid_orders,
    "sellers_performance": sellers_performance,
    "customer_experience": customer_experience,
    "order_items_detailed": order_items_detailed,
}

# Upstream lake tables for each analytical table.
TABLE_DEPENDENCIES = {
    "paid_orders": ("order_items", "orders", "sellers", "customers", "order_payments"),
    "sellers_performance": (
        "sellers",
        "order_items",
        "products",
        "orders",
        "order_reviews",
    ),
    "customer_experience": ("customers", "orders", "order_items", "order_reviews"),
    "order_items_detailed": (
        "order_items",
        "products",
        "sellers",
        "orders",
        "customers",
    ),
}

# Key column of each table that the build report checks for nulls.
_NULL_CHECK_KEYS = {
    "paid_orders": "order_id",
    "sellers_performance": "seller_id",
    "customer_experience": "customer_id",
    "order_items_detailed": "customer_id",
}


@contextmanager
def shared_inputs(
    market: Market, tables: Iterable[str], retry: Retry | None = None
) -> Iterator[Market]:
    """Yield the input `Market` for `tables`, bucketed by order if multiple analytical tables will share it."""
    dependencies = [
        TABLE_DEPENDENCIES[table] for table in tables if table in TABLE_DEPENDENCIES
    ]
    with ExitStack() as stack:

        def prepare_inputs() -> Market:
            return (
                stack.enter_context(
                    bucketed_by_order(market, set().union(*dependencies))
                )
                if len(dependencies) > 1
                else market
            )

        yield (
            retry.run("storing the inputs by order", prepare_inputs)
            if retry
            else prepare_inputs()
        )


def build_tables(
    market: Market, lake: Database | Catalog, replace: bool = False
) -> dict[str, str]:
    """Build the four analytical tables and return the action taken for each: `created`, `replaced` or `kept`.

    Existing tables are skipped, even if stale, unless `replace` is set.
    """
    if market.sellers.isEmpty():
        raise InputNotReadyError(
            "the sellers table is empty, so the load has not brought anything to build on"
        )

    action_if_exists = "replaced" if replace else "kept"
    actions = {
        table: action_if_exists if lake.exists(table) else "created"
        for table in ANALYTICAL_TABLES
    }
    tables_to_build = [table for table, action in actions.items() if action != "kept"]
    with shared_inputs(market, tables_to_build) as inputs:
        run_in_parallel(
            lake.spark,
            tables_to_build,
            lambda table: lake.write(table, ANALYTICAL_TABLES[table](inputs)),
        )
    return actions


def build_report(lake: Database, actions: dict[str, str]) -> DataFrame:
    """Report each table's `build_tables` action, row count, total amount and null key count."""
    return union_all(
        lake.read(table).agg(
            lit(table).alias("table_name"),
            lit(action).alias("action"),
            count("*").alias("row_count"),
            total_amount(table).alias("amount"),
            count_if(col(_NULL_CHECK_KEYS[table]).isNull()).alias("null_keys"),
        )
        for table, action in actions.items()
    )


def build_paid_orders(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Write and return the orders that have a payment, at order, seller and payment grain."""
    return _stored(spark, location, lake, "paid_orders", paid_orders)


def build_paid_orders_strict(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Write and return deduplicated paid orders, excluding cancelled orders."""
    return _stored(spark, location, lake, "paid_orders_strict", paid_orders_strict)


def build_sellers_performance(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Write and return the classic seller scorecard, with its extra seller rows and amounts inflated by join fan-out."""
    return _stored(spark, location, lake, "sellers_performance", sellers_performance)


def build_sellers_performance_exact(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Write and return the scorecard with one row per seller and no join fan-out."""
    return _stored(
        spark, location, lake, "sellers_performance_exact", sellers_performance_exact
    )


def build_customer_experience(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Write and return the classic table of reviews, orders and lifetime value per account."""
    return _stored(spark, location, lake, "customer_experience", customer_experience)


def build_customer_experience_by_person(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Write and return reviews, orders and lifetime value per person, with no join fan-out."""
    return _stored(
        spark,
        location,
        lake,
        "customer_experience_by_person",
        customer_experience_by_person,
    )


def build_order_items_detailed(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Write and return all order items, enriched with order, cleaned product, seller and customer data."""
    return _stored(spark, location, lake, "order_items_detailed", order_items_detailed)


def _stored(
    spark: SparkSession,
    location: str,
    lake: str | None,
    table: str,
    builder: TableBuilder,
) -> DataFrame:
    market = read_market(spark, location, every_copy=table in ANALYTICAL_TABLES)
    return open_database(spark, lake).write(table, builder(market))
