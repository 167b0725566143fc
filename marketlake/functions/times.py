"""Date and time arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, trunc

from marketlake.functions.numbers import as_column


def timestamp_literal(text: str) -> Column:
    """Create a `timestamp_ntz` literal from a date or timestamp string, such as `2024-01-01 00:00:00`."""
    return lit(text).cast("timestamp_ntz")


def as_date(time: Column | str) -> Column:
    return as_column(time).cast("date")


def week_of(time: Column | str) -> Column:
    """Truncate a timestamp to the Monday that starts its week."""
    return trunc(as_date(time), "week")


def month_start(time: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(as_date(time), "month")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(as_date(end), as_date(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def hours_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / 3600


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional 24-hour days."""
    return seconds_between(start, end) / 86400
