"""Access to a marketplace's tables, stored in either a Parquet extract or a lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.ranking import deduplicate_by_key
from marketlake.operators.skew import has_hot_key
from marketlake.sources.catalog import Catalog
from marketlake.sources.database import Database
from marketlake.sources.schemas import EXTRACT_TABLES

# Primary key columns per table. Keys are unique in extracts, but landed files may contain duplicates.
KEYS = {
    "order_headers": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "category_translation": ["product_category_name"],
}
PARENT_TABLES = (
    "order_headers",
    "customers",
    "sellers",
    "products",
    "category_translation",
)


class Market:
    """Provides the marketplace tables by name, loading each lazily.

    `has_unique_parents` means that none of `PARENT_TABLES` has duplicate keys. Only a market bucketed
    by order has `prepared` DataFrames, which several plans share. Its customers are stored in
    `account_buckets` buckets, unless an account is a hot key.
    """

    def __init__(
        self, load_table: Callable[[str], DataFrame], has_unique_parents: bool
    ):
        self.has_unique_parents = has_unique_parents
        self.prepared: dict[str, DataFrame] = {}
        self.account_buckets = 0
        self._open_table = load_table
        self._tables: dict[str, DataFrame] = {}
        self._hot: dict[str, bool] = {}

    @classmethod
    def of_lake(cls, lake: Database | Catalog) -> "Market":
        """Create a market from the lake's tables as stored, including duplicate keys."""

        def load_table(name: str) -> DataFrame:
            if name == "order_updates" and isinstance(lake, Database):
                return lake.read_stored(name)
            return lake.read("orders" if name == "order_headers" else name)

        return cls(load_table, has_unique_parents=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._open_table(name)
        return self._tables[name]

    def replacing(self, **tables: DataFrame) -> "Market":
        """Return a copy with some tables replaced, e.g. `order_headers=...`. Replacements must preserve key uniqueness."""
        return Market(
            lambda name: tables[name] if name in tables else self.table(name),
            self.has_unique_parents,
        )

    def with_unique_parents(self) -> "Market":
        """Return a copy with orders, customers, sellers, products and translations deduplicated by key."""

        def load_table(name: str) -> DataFrame:
            df = self.table(name)
            return deduplicate_by_key(df, KEYS[name]) if name in PARENT_TABLES else df

        return Market(load_table, has_unique_parents=True)

    def has_hot_order(self, name: str) -> bool:
        """Return whether any order has too many rows in the table for one task. Triggers a Spark job on the first call."""
        if name not in self._hot:
            self._hot[name] = not self.is_bucketed and has_hot_key(
                self.table(name), ["order_id"]
            )
        return self._hot[name]

    is_bucketed = property(lambda self: bool(self.prepared))
    orders = property(lambda self: self.table("order_headers"))
    items = property(lambda self: self.table("order_items"))
    payments = property(lambda self: self.table("order_payments"))
    reviews = property(lambda self: self.table("order_reviews"))
    customers = property(lambda self: self.table("customers"))
    sellers = property(lambda self: self.table("sellers"))
    products = property(lambda self: self.table("products"))
    updates = property(lambda self: self.table("order_updates"))
    geolocation = property(lambda self: self.table("geolocation"))
    translations = property(lambda self: self.table("category_translation"))


def read_market(spark: SparkSession, location: str, every_copy: bool = False) -> Market:
    """Open the tables at `location`: a folder of `<table>.parquet` extracts, or a loaded lake.

    In both cases there is one row per order, customer, seller and product, which the reports rely on. Set
    `every_copy` to keep a lake's duplicate keys, as the definitions of the four classic tables require.
    """
    lake = Database(spark, location)
    if lake.exists("orders"):
        return (
            Market.of_lake(lake)
            if every_copy
            else Market.of_lake(lake).with_unique_parents()
        )

    def load_table(name: str) -> DataFrame:
        return spark.read.schema(EXTRACT_TABLES[name]).parquet(
            f"{location}/{name}.parquet"
        )

    return Market(load_table, has_unique_parents=True)
