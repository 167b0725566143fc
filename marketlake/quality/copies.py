"""Reconciliation of warehouse tables against the lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from marketlake.functions.digests import row_digest
from marketlake.functions.numbers import zero_if_null
from marketlake.operators.frames import create_local_df, union_all
from marketlake.sources.database import Database


def reconcile(lake: Database, warehouse: Database, tables: Sequence[str]) -> DataFrame:
    """Report each table's total and unmatched row counts on both sides. Duplicates count; row order is ignored.

    A missing table is treated as empty and is never `in_sync`. Only row digests are shuffled.
    """
    count_diff = col("in_lake") - col("in_warehouse")

    def reconcile_table(table: str) -> DataFrame:
        exists_in_both = lake.exists(table) and warehouse.exists(table)
        return (
            _read_row_digests(lake, table, True)
            .union(_read_row_digests(warehouse, table, False))
            .groupBy("digest")
            .agg(
                count_if("is_lake").alias("in_lake"),
                count_if(~col("is_lake")).alias("in_warehouse"),
            )
            .agg(
                lit(table).alias("table_name"),
                zero_if_null(F.sum("in_lake")).alias("lake_rows"),
                zero_if_null(F.sum("in_warehouse")).alias("warehouse_rows"),
                zero_if_null(F.sum(when(count_diff > 0, count_diff))).alias(
                    "only_in_lake"
                ),
                zero_if_null(F.sum(when(count_diff < 0, -count_diff))).alias(
                    "only_in_warehouse"
                ),
                (lit(exists_in_both) & (count_if(count_diff != 0) == 0)).alias(
                    "in_sync"
                ),
            )
        )

    return union_all(map(reconcile_table, tables))


def _read_row_digests(database: Database, table: str, is_lake: bool) -> DataFrame:
    if not database.exists(table):
        return create_local_df(database.spark, [], "digest binary, is_lake boolean")
    df = database.read(table)
    return df.select(
        row_digest(*df.columns).alias("digest"), lit(is_lake).alias("is_lake")
    )
