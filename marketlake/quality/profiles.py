"""Column profiles, computed in a single pass per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trim,
    when,
)

from marketlake.functions.numbers import is_finite, to_number
from marketlake.functions.text import is_filled
from marketlake.operators.frames import union_all
from marketlake.sources.market import read_market
from marketlake.sources.schemas import PRODUCT_MEASURES, TEXT

PROFILED_TABLES = (
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "sellers",
    "products",
)
PROFILE_COLUMNS = (
    "table_name string, column_name string, ordinal int, data_type string, "
    "row_count bigint, non_null_count bigint, blank_count bigint"
)


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Return each column's position, data type, and counts of rows, non-null values and blank strings."""
    column_stats = [
        struct(
            lit(table).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count(field.name).alias("non_null_count"),
            count_if(
                trim(field.name) == "" if field.dataType == TEXT else lit(False)
            ).alias("blank_count"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def lake_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile every column of the seven source tables."""
    market = read_market(spark, location)
    return union_all(
        profile_columns(market.table(table), table) for table in PROFILED_TABLES
    )


def product_measure_audit(spark: SparkSession, location: str) -> DataFrame:
    """Report how many values of each product measure are zero-filled by cleaning, and the effect on its mean."""
    products = read_market(spark, location).products
    parsed_df = products.select(
        *(is_filled(trim(name)).alias(f"{name}_filled") for name in PRODUCT_MEASURES),
        *(to_number(name).alias(name) for name in PRODUCT_MEASURES),
    )
    return parsed_df.agg(
        array(*map(_audit_measure, PRODUCT_MEASURES)).alias("measures")
    ).select(inline("measures"))


def _audit_measure(name: str) -> Column:
    value = col(name)
    populated = col(f"{name}_filled")
    finite = is_finite(value)
    return struct(
        lit(name).alias("measure"),
        count_if(~populated).alias("missing_cells"),
        count_if(finite).alias("number_cells"),
        count_if(~finite).alias("infinite_cells"),
        count_if(populated & value.isNull()).alias("unreadable_cells"),
        count_if(finite & (value <= 0)).alias("non_positive_cells"),
        avg(when(finite, value)).alias("mean_of_numbers"),
        avg(when(value.isNull(), 0.0).when(finite, value)).alias("mean_after_cleaning"),
    )
