"""Helpers for reading corpus tables and joining per-document results back to the source rows.

Operators that compare documents work on narrow rows and read the text as rarely as possible. These
rows are keyed by `doc`, the document id, and `version`, a hash of the text. Rows with the same id
and text are therefore one document, while rows that share only an id are different documents.
Documents with a null id sort last.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, xxhash64

from marketlake.session import apply_defaults

DOCUMENT_KEY_COLUMNS = ["doc", "version"]

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"

NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{location}/{name}.parquet")


def require_at_least(lower_bound: float, **settings: float) -> None:
    """Reject settings below `lower_bound`, which could make an operator fail midway or silently drop valid data."""
    for name, value in settings.items():
        if not value >= lower_bound:
            raise ValueError(f"{name} must be at least {lower_bound}, not {value}")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def document_key() -> list[Column]:
    """Derive the `DOCUMENT_KEY_COLUMNS` from `doc_id` and `text`."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), xxhash64(text_or_empty()).alias("version")]


def join_document_attributes(
    docs: DataFrame,
    attributes_df: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
    how: str = "left",
) -> DataFrame:
    """Join `docs` to `attributes_df`, which must contain the `DOCUMENT_KEY_COLUMNS`.

    `transform` receives the joined DataFrame and the attributes as a temporary struct column, which avoids name
    collisions with `docs`. The attributes are the build side of a shuffle hash join, so the text is never sorted.
    """
    key_col = unique_column_name(docs, "key")
    attributes_col = unique_column_name(docs, "facts")
    packed_df = attributes_df.select(F.struct("*").alias(attributes_col)).hint(
        "shuffle_hash"
    )
    join_condition = [
        col(key_col)[name] == col(attributes_col)[name] for name in DOCUMENT_KEY_COLUMNS
    ]
    joined_df = docs.withColumn(key_col, F.struct(*document_key())).join(
        packed_df, join_condition, how
    )
    return transform(joined_df, col(attributes_col)).drop(key_col, attributes_col)


def with_struct_fields(df: DataFrame, struct: Column, fields: list[str]) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "result")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in fields})
        .drop(temp_col)
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it for each array element."""
    return F.transform(array(value), lambda x: func(x))[0]
