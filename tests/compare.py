"""Helpers for comparing Spark and DuckDB results over the same Parquet files."""

import math
from collections.abc import Callable
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from marketlake.definitions import expand_query_references
from marketlake.steps import run_in_parallel


def connect(location: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the extract."""
    connection = duckdb.connect()
    for path in Path(location).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_rows(location: str, sql: str, **dataframes: DataFrame) -> list[tuple]:
    """Run `sql` in DuckDB and return its rows. Each of `dataframes` is registered as a view under its keyword."""
    with connect(location) as connection:
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(expand_query_references(sql)).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order. Arrow avoids converting timestamps to the local time zone."""
    return sorted(
        zip(*(column.to_pylist() for column in df.toArrow().columns)), key=_sort_key
    )


def assert_matches_sql(df: DataFrame, location: str, sql: str) -> None:
    """Assert that `df` and `sql` have the same column names, column order and rows, allowing for rounding in doubles."""
    with connect(location) as connection:
        relation = connection.sql(expand_query_references(sql))
        assert df.columns == relation.columns
        assert_same_rows(collect_sorted_rows(df), relation.fetchall())


def assert_matches_sql_on_extracts(
    spark: SparkSession, job: Callable, locations: list[str], sql: str
) -> None:
    """Run `assert_matches_sql` on several extracts in parallel, since small jobs spend most of their time waiting."""

    def check_extract(location: str) -> None:
        try:
            assert_matches_sql(job(spark, location), location, sql)
        except Exception as error:
            error.add_note(f"on {location}")
            raise

    run_in_parallel(spark, locations, check_extract)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point rounding cannot change the row order."""
    exact_values = [
        _to_canonical_string(value) for value in row if not isinstance(value, float)
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _to_canonical_string(value) -> str:
    return str(value.normalize() + 0 if isinstance(value, Decimal) else value)
