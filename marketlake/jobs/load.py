"""Load landed CSV files into typed lake tables and quarantine malformed records."""

import logging
import uuid
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from marketlake.functions.text import null_if_empty
from marketlake.operators.frames import union_all
from marketlake.plans.products import clean_products
from marketlake.quality.measures import total_amount, count_empty_cells, null_cells
from marketlake.quality.readiness import InputNotReadyError
from marketlake.sources.csv_records import REJECTED_SCHEMA, parse_records
from marketlake.sources.database import Database, open_database, partition_value
from marketlake.sources.landing import (
    LandingZone,
    header_text,
    is_data_record,
    open_extract_landing_zone,
)
from marketlake.sources.schemas import (
    FILES,
    LANDED_TABLES,
    LOADABLE_TABLES,
    LOOKUP_TABLES,
    TEXT,
    TIME,
)
from marketlake.steps import run_in_parallel

log = logging.getLogger(__name__)

ORDER_TABLES = ("orders", "order_items", "order_payments", "order_reviews")
QUARANTINE_TABLE = "rejected_records"


def rejects_table_name(table: str) -> str:
    """Return the name of the lake table that stores the records rejected from `table`."""
    return f"{table}_rejected"


def stage_parsed(
    lake: Database, table: str, parsed_df: DataFrame
) -> tuple[list[str], list[str]]:
    """Stage parsed records in a single pass and return the accepted and rejected folders.

    Accepted records keep their raw text only in `order_updates`, where it is the tie-breaker between exports.
    """
    is_rejected = col("reason").isNotNull()
    record_text = when(is_rejected | lit(table == "order_updates"), col("record_text"))
    folders = lake.stage(
        table,
        parsed_df.withColumns({"record_text": record_text, "rejected": is_rejected}),
        "rejected",
    )
    return (
        [folder for folder in folders if partition_value(folder) == "false"],
        [folder for folder in folders if partition_value(folder) == "true"],
    )


def load_table(
    landing: LandingZone,
    lake: Database,
    table: str,
    notes: dict | None = None,
    blank_as_null: bool = False,
    by_name: bool = False,
) -> None:
    """Overwrite a lake table and its rejects table with the contents of its landed files.

    Fields are mapped by position, or by each file's header if `by_name` is set. Each column's type and non-null
    count are collected during the write, logged, and saved in the table's notes. This profile is taken before
    product measurements are cast to numbers. Empty strings are preserved, except in non-ID columns when
    `blank_as_null` is set. The `files` note lists the folders from which the loaded file names can be read.
    """
    schema = LOADABLE_TABLES[table]
    observation = Observation()
    records = parse_records(landing.records(table), schema, by_name).observe(
        observation, *_ingestion_metrics(schema)
    )
    cleaned_df = clean_records(table, records, blank_as_null)
    accepted_folders, rejected_folders = stage_parsed(lake, table, cleaned_df)

    counts = Counter(observation.get if accepted_folders or rejected_folders else {})
    profile = {
        field.name: {
            "type": field.dataType.simpleString(),
            "non_null": counts[field.name],
        }
        for field in schema
    }
    log.info("%s arrived as %s", table, profile)
    if (header_mismatches := counts["odd_headers"]) and not by_name:
        log.warning(
            "%d file(s) of %s have an unexpected header and were read by position",
            header_mismatches,
            table,
        )
    load_notes = {"load": uuid.uuid4().hex}
    lake.commit(
        rejects_table_name(table), REJECTED_SCHEMA, rejected_folders, notes=load_notes
    )
    hidden_columns = ["record_text"] if table == "order_updates" else []
    lake.commit(
        table,
        StructType(
            [cleaned_df.schema[name] for name in [*schema.names, *hidden_columns]]
        ),
        accepted_folders,
        notes={
            **(notes or {}),
            **load_notes,
            "arrived_as": profile,
            "files": accepted_folders + rejected_folders,
            "blank_as_null": blank_as_null,
        },
        view=(
            f"SELECT {', '.join(schema.names)} FROM {{rows}}"
            if hidden_columns
            else None
        ),
    )


def clean_records(
    table: str, records: DataFrame, blank_as_null: bool = False
) -> DataFrame:
    """Prepare parsed records for storage: drop header rows and cast product measurements to numbers."""
    df = records.filter(is_data_record())
    if table == "products":
        df = clean_products(df)
    columns_to_clean = [
        name
        for name in LOADABLE_TABLES[table].names
        if blank_as_null and not name.endswith("_id")
    ]
    return df.withColumns(
        {
            name: null_if_empty(name)
            for name in columns_to_clean
            if df.schema[name].dataType == TEXT
        }
    )


def loaded_files(lake: Database, table: str) -> DataFrame:
    """Return the `drop_folder` and `file_name` of each file already loaded into the table."""
    if "files" not in (notes := lake.notes(table)):
        raise InputNotReadyError(
            f"{table} was not loaded from files, so it is unknown which of them it holds"
        )
    return lake.read_staged(FILES, notes["files"]).distinct()


def _ingestion_metrics(schema: StructType) -> list[Column]:
    is_accepted = is_data_record() & col("reason").isNull()
    non_null_counts = [
        count_if(is_accepted & col(name).isNotNull()).alias(name)
        for name in schema.names
    ]
    return [
        *non_null_counts,
        count_if(header_text() != ",".join(schema.names)).alias("odd_headers"),
    ]


def load_tables(
    landing: LandingZone,
    lake: Database,
    tables: Iterable[str] = LANDED_TABLES,
    blank_as_null: bool = False,
    by_name: bool = False,
) -> None:
    """Load tables in parallel. Each load overwrites its table, so reruns do not create duplicates."""
    run_in_parallel(
        lake.spark,
        tables,
        lambda table: load_table(landing, lake, table, None, blank_as_null, by_name),
    )


def rejected_records(
    lake: Database, tables: Iterable[str] = LANDED_TABLES
) -> DataFrame:
    """Return the rejected records of the given tables, with their source file, record number and reason."""
    return union_all(
        lake.read(rejects_table_name(table)).withColumn("table_name", lit(table))
        for table in tables
    ).select(
        "drop_folder",
        "file_name",
        "record_no",
        "table_name",
        "reason",
        "bad_column",
        "record_text",
    )


def load_report(lake: Database, tables: Iterable[str]) -> DataFrame:
    """Report each stored table's row and reject counts, null and empty cells, total amount and latest timestamp."""

    def summarize_table(table: str) -> DataFrame:
        df = lake.read(table)
        max_timestamps = [
            F.max(field.name) for field in df.schema if field.dataType == TIME
        ]
        return df.agg(
            lit(table).alias("table_name"),
            count("*").alias("loaded_rows"),
            lake.read(rejects_table_name(table))
            .agg(count("*"))
            .scalar()
            .alias("rejected_rows"),
            null_cells(df).alias("null_cells"),
            count_empty_cells(df).alias("empty_cells"),
            total_amount(table).alias("amount"),
            array_max(array(lit(None).cast(TIME), *max_timestamps)).alias(
                "latest_time"
            ),
        )

    return union_all(map(summarize_table, tables))


def load_order_files(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Load orders, items, payments and reviews, and report on each stored table."""
    return load_report(
        _load_into_lake(spark, location, lake, ORDER_TABLES), ORDER_TABLES
    )


def load_lookup_files(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Load the geolocation and category translation lookups used by some reports, and report on both tables."""
    return load_report(
        _load_into_lake(spark, location, lake, LOOKUP_TABLES), LOOKUP_TABLES
    ).drop("amount", "latest_time")


def load_customer_seller_files(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Load customers and sellers with their text unmodified, and return their union as one table of parties."""
    database = _load_into_lake(spark, location, lake, ("customers", "sellers"))

    def select_parties(table: str, role: str, customer_unique_id: Column) -> DataFrame:
        return database.read(table).select(
            lit(table).alias("table_name"),
            col(f"{role}_id").alias("party_id"),
            customer_unique_id.alias("customer_unique_id"),
            *(
                col(f"{role}_{name}").alias(name)
                for name in ("zip_code_prefix", "city", "state")
            ),
        )

    customers = select_parties("customers", "customer", col("customer_unique_id"))
    return customers.unionByName(
        select_parties("sellers", "seller", lit(None).cast("string"))
    )


def load_product_file(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Load products, casting their measurements to numbers, and return the stored table."""
    return _load_into_lake(spark, location, lake, ["products"]).read("products")


def load_review_text(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Load reviews, preserving comments verbatim, and return the stored table."""
    return _load_into_lake(spark, location, lake, ["order_reviews"]).read(
        "order_reviews"
    )


def load_rejected_records(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Load all seven tables and write their rejected records to one quarantine table."""
    database = _load_into_lake(spark, location, lake, LANDED_TABLES)
    return database.write(QUARANTINE_TABLE, rejected_records(database))


def load_by_header_name(
    spark: SparkSession, location: str, lake: str | None = None
) -> DataFrame:
    """Load the seven tables from an extract's later drops, which have schema drift, and profile each stored column."""
    database = open_database(spark, lake)
    load_tables(
        open_extract_landing_zone(spark, location, "csv_later_records"),
        database,
        by_name=True,
    )

    def profile_table(table: str) -> DataFrame:
        df = database.read(table)
        column_stats = [
            struct(
                lit(name).alias("name"),
                count(name).alias("filled"),
                count_distinct(name).alias("distinct"),
            )
            for name in df.columns
        ]
        stats_df = df.agg(
            count("*").alias("loaded_rows"), array(*column_stats).alias("counts")
        )
        return stats_df.select("loaded_rows", inline("counts")).select(
            lit(table).alias("table_name"),
            col("name").alias("column_name"),
            "loaded_rows",
            database.read(rejects_table_name(table))
            .agg(count("*"))
            .scalar()
            .alias("rejected_rows"),
            (col("loaded_rows") - col("filled")).alias("null_cells"),
            col("distinct").alias("distinct_values"),
        )

    return union_all(map(profile_table, LANDED_TABLES))


def _load_into_lake(
    spark: SparkSession, location: str, lake: str | None, tables: Iterable[str]
) -> Database:
    database = open_database(spark, lake)
    load_tables(open_extract_landing_zone(spark, location), database, tables)
    return database
