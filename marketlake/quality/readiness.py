"""Readiness checks that verify the next pipeline stage has input data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat_ws, count_if, when

from marketlake.operators.frames import create_local_df
from marketlake.sources.catalog import Catalog
from marketlake.sources.database import Database
from marketlake.sources.landing import (
    LandingZone,
    is_csv_name,
    open_extract_landing_zone,
)
from marketlake.sources.schemas import LANDED_TABLES
from marketlake.steps import run_in_parallel

log = logging.getLogger(__name__)


class InputNotReadyError(RuntimeError):
    """Raised when a job's input is missing or empty."""


def folder_readiness(landing: LandingZone) -> DataFrame:
    """Return each drop folder's CSV file count and the expected tables that have no file in it."""
    file_name = col("file_name")
    missing_tables = [
        when(~bool_or(file_name == landing.file_name(table)), table)
        for table in sorted(LANDED_TABLES)
    ]
    return (
        landing.file_places()
        .distinct()
        .groupBy("drop_folder")
        .agg(
            count_if(is_csv_name()).alias("csv_files"),
            concat_ws(",", *missing_tables).alias("missing_tables"),
        )
        .select(
            "drop_folder",
            "csv_files",
            (col("csv_files") > 0).alias("has_csv"),
            "missing_tables",
            (col("missing_tables") == "").alias("complete"),
        )
    )


def input_files_ready(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each drop folder of an extract contains CSV files, and which tables are missing."""
    return folder_readiness(open_extract_landing_zone(spark, location))


def table_is_ready(lake: Database | Catalog, table: str) -> bool:
    """Return whether the table exists, is readable and is non-empty. Never raises, and reads at most one row."""
    try:
        return lake.exists(table) and not lake.read(table).isEmpty()
    except Exception as error:
        log.warning("table %s cannot be read: %s", table, error)
        return False


def table_readiness(lake: Database, tables: Sequence[str]) -> DataFrame:
    """Report whether each table exists in the lake and whether it is ready."""
    existing_tables = set(lake.tables())
    rows = run_in_parallel(
        lake.spark,
        tables,
        lambda table: (table, table in existing_tables, table_is_ready(lake, table)),
    )
    return create_local_df(
        lake.spark, rows, "table_name string, is_present boolean, ready boolean"
    )
