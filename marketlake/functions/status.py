"""Order status and review score predicates. Statuses are case-insensitive but not trimmed; nulls propagate."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower

from marketlake.functions.numbers import as_column


def is_delivered(status: Column | str = "order_status") -> Column:
    return lower(status) == "delivered"


def is_canceled(status: Column | str = "order_status") -> Column:
    """Match all cancellation statuses, such as `canceled`, `cancelled` and `cancel_requested`."""
    return lower(status).contains("cancel")


def is_standing(status: Column | str = "order_status") -> Column:
    """Check that the status is non-null and not cancelled, so the order's items count as sold."""
    return ~is_canceled(status)


def has_valid_score(score: Column | str = "review_score") -> Column:
    """Check that the review score is between 1 and 5, inclusive."""
    return as_column(score).between(1, 5)


def has_low_score(score: str = "review_score") -> Column:
    return col(score) <= 2
