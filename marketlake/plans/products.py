"""Product cleaning."""

from pyspark.sql import DataFrame

from marketlake.functions.numbers import zero_if_null, to_number
from marketlake.sources.schemas import PRODUCT_MEASURES, TEXT


def clean_products(products: DataFrame) -> DataFrame:
    """Cast string-typed measure columns to double, replacing their null or unparseable values with 0."""
    string_columns = [
        name for name in PRODUCT_MEASURES if products.schema[name].dataType == TEXT
    ]
    return products.withColumns(
        {name: zero_if_null(to_number(name)) for name in string_columns}
    )
