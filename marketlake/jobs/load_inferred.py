"""Load files with schema inference, for exploring a new export that has no declared schema.

The table name comes from the file name, the columns from the header, and each column's type from all its values.
Inferred types change with the data: one empty cell makes a column a string, and zip prefixes lose their
leading zeros. The regular job therefore uses the declared schemas.
"""

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_and,
    coalesce,
    col,
    lit,
    posexplode,
    regexp_replace,
    trim,
    when,
)

from marketlake.jobs.load import rejects_table_name
from marketlake.operators.frames import create_local_df, union_all
from marketlake.operators.lineage import materialize, scratch_scope
from marketlake.quality.profiles import PROFILE_COLUMNS, profile_columns
from marketlake.sources.csv_records import (
    REJECTED_SCHEMA,
    parse_file_headers,
    with_fields_by_name,
)
from marketlake.sources.database import Database, open_database
from marketlake.sources.landing import (
    LandingZone,
    is_data_record,
    open_extract_landing_zone,
)
from marketlake.sources.schemas import FILES
from marketlake.steps import run_in_parallel

# Each table needs its own Spark jobs, so loading fails above these limits on tables and on columns per table.
MAX_TABLES = 500
MAX_COLUMNS = 2000

# Candidate column types, narrowest first, each with the regex that all of a column's values must match.
_NUMERIC_PATTERNS = {
    "bigint": r"[+-]?[0-9]{1,18}",
    "double": r"[+-]?[0-9]{1,18}(\.[0-9]+)?",
}

# Matches a date suffix in a file name, optionally followed by a time or a counter.
_DATE_SUFFIX_PATTERN = r"(?<=.)[-_. ][0-9]{4}-?[0-9]{2}-?[0-9]{2}[-_T0-9]*\z"


def load_inferred(landing: LandingZone, lake: Database) -> list[str]:
    """Overwrite a lake table for every file name that belongs to a load task, and return the table names.

    Files whose names differ only by a date suffix share a table. Its schema is the union of their columns,
    ignoring case, spacing and order; a duplicate column name resolves to its first occurrence, and columns
    missing from a file are null. Records from a file with a missing or malformed header are rejected.
    """
    stem = regexp_replace(landing.table_of_file(), _DATE_SUFFIX_PATTERN, "")
    table_name = regexp_replace(
        regexp_replace(stem, r"\W", "_"), r"\A(?![A-Za-z])", "t"
    )
    files = materialize(
        landing.file_places().distinct().withColumn("table_name", table_name).dropna()
    )
    tables = _collect_with_limit(
        MAX_TABLES,
        "tables",
        files.select("table_name").distinct().orderBy("table_name"),
    )

    def ingest_table(table: str) -> bool:
        table_files = (
            files.filter(col("table_name") == table).select(FILES.names).collect()
        )
        with scratch_scope():
            return _load_inferred_table(
                landing.to_records(landing.scan_files(table_files)), lake, table
            )

    return [
        table
        for table, loaded in zip(
            tables, run_in_parallel(lake.spark, tables, ingest_table)
        )
        if loaded
    ]


def inferred_schema_report(lake: Database, tables: list[str]) -> DataFrame:
    """Profile the columns of the loaded tables, including their inferred types."""
    profiles = [profile_columns(lake.read(table), table) for table in tables]
    return union_all([create_local_df(lake.spark, [], PROFILE_COLUMNS), *profiles])


def load_inferred_tables(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Load an extract's landed files with schema inference, and profile the stored tables."""
    database = open_database(spark, lake)
    return inferred_schema_report(
        database, load_inferred(open_extract_landing_zone(spark, location), database)
    )


def load_inferred_later_tables(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Load and profile an extract's later drops, inferring schemas for their new tables and varying headers."""
    database = open_database(spark, lake)
    return inferred_schema_report(
        database,
        load_inferred(
            open_extract_landing_zone(spark, location, "csv_later_records"), database
        ),
    )


def _load_inferred_table(records: DataFrame, lake: Database, table: str) -> bool:
    """Write the rejects and, if any file has a readable header, the table. Return whether the table was written."""
    headers = parse_file_headers(records)
    column_positions = (
        headers.select(posexplode(array_distinct("header")))
        .groupBy("col")
        .agg(avg("pos").alias("place"))
    )
    column_names = _collect_with_limit(
        MAX_COLUMNS,
        f"columns in {table}",
        column_positions.orderBy("place", "col").select("col"),
    )
    column_mapping = {
        f"cell_{position}": name for position, name in enumerate(column_names or [""])
    }
    is_rejected = col("_fault").isNotNull()
    parsed_df = with_fields_by_name(
        records.filter(is_data_record()), headers, column_mapping
    )
    parsed_df = materialize(
        parsed_df.withColumn("record_text", when(is_rejected, col("record_text")))
    )
    rejected_df = parsed_df.filter(is_rejected).withColumns(
        {"reason": col("_fault"), "bad_column": lit(None).cast("string")}
    )
    lake.write(rejects_table_name(table), rejected_df.select(REJECTED_SCHEMA.names))
    if column_names:
        inferred_types = (
            parsed_df.filter(~is_rejected)
            .agg(*map(_narrowest_type, column_mapping))
            .first()
        )
        typed_columns = [
            col(cell).cast(data_type)
            for cell, data_type in zip(column_mapping, inferred_types, strict=True)
        ]
        lake.write(
            table,
            parsed_df.filter(~is_rejected)
            .select(typed_columns)
            .toDF(*_sanitize_column_names(column_names)),
        )
    return bool(column_names)


def _collect_with_limit(limit: int, label: str, names_df: DataFrame) -> list[str]:
    names = [name for (name,) in names_df.limit(limit + 1).collect()]
    if len(names) > limit:
        raise ValueError(f"there are more than {limit} {label}")
    return names


def _narrowest_type(cell: str) -> Column:
    candidate_types = [
        when(bool_and(trim(cell).rlike(rf"\A{pattern}\z")), data_type)
        for data_type, pattern in _NUMERIC_PATTERNS.items()
    ]
    return coalesce(*candidate_types, lit("string"))


def _sanitize_column_names(header: list[str]) -> list[str]:
    """Make header names SQL-safe, appending the column position to any that end up empty or duplicated."""
    names = [re.sub(r"\W", "_", name) for name in header]
    name_counts = Counter(names)
    return [
        name if name and name_counts[name] == 1 else f"{name}__{position}"
        for position, name in enumerate(names, 1)
    ]
