"""Numeric parsing and exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trim, try_divide, when

MONEY_TOTAL_TYPE = "decimal(22,2)"

# Stricter than a cast, which also accepts `1d`, `2f`, `nan` and hexadecimal.
_NUMBER_PATTERN = (
    r"\A[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))\z"
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_number(text: Column | str) -> Column:
    """Parse a decimal number or infinity as a double, ignoring surrounding spaces. Return null for other text."""
    trimmed = trim(text)
    return when(trimmed.rlike(_NUMBER_PATTERN), trimmed.try_cast("double"))


def is_finite(number: Column | str) -> Column:
    return F.abs(number) < float("inf")


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null on division by zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def amount_charged() -> Column:
    """Return price plus freight for an order item, treating nulls as 0."""
    return zero_if_null("price") + zero_if_null("freight_value")
