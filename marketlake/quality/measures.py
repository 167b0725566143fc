"""Aggregate expressions that jobs use to report metrics on stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from marketlake.functions.numbers import MONEY_TOTAL_TYPE, total
from marketlake.sources.schemas import TEXT

# The monetary column used for the control total of each table that has one.
AMOUNT_COLUMNS = {
    "order_items": "price",
    "order_items_detailed": "price",
    "order_payments": "payment_value",
    "paid_orders": "payment_value",
    "sellers_performance": "seller_sold_amount",
    "customer_experience": "ltv",
}


def total_amount(table: str) -> Column:
    """Sum the table's amount column, or return null if it has no such column or no values."""
    return (
        total(AMOUNT_COLUMNS[table])
        if table in AMOUNT_COLUMNS
        else lit(None).cast(MONEY_TOTAL_TYPE)
    )


def null_cells(df: DataFrame) -> Column:
    return count("*") * len(df.columns) - sum(count(name) for name in df.columns)


def count_empty_cells(df: DataFrame) -> Column:
    string_columns = [field.name for field in df.schema if field.dataType == TEXT]
    return sum(
        (count_if(col(name) == "") for name in string_columns), lit(0).cast("long")
    )
