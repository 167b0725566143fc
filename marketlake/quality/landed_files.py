"""Inspections of landed files: routing, file health and column type inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from marketlake.functions.numbers import ratio
from marketlake.operators.frames import union_all
from marketlake.sources.csv_records import (
    is_well_formed_record,
    parse_records,
    with_fields_by_position,
)
from marketlake.sources.landing import (
    LandingZone,
    header_text,
    is_data_record,
    open_extract_landing_zone,
)
from marketlake.sources.schemas import LANDED_TABLES


def file_routes(landing: LandingZone) -> DataFrame:
    """Return each file's data record count, and the load task and target table derived from its name."""
    return (
        landing.records()
        .groupBy("drop_folder", "file_name")
        .agg(count_if(is_data_record()).alias("record_count"))
        .select(
            "drop_folder",
            "file_name",
            landing.task_of_file().alias("task"),
            landing.table_of_file().alias("table_name"),
            "record_count",
        )
    )


def file_health(landing: LandingZone) -> DataFrame:
    """Validate the header and count the records a load would reject, for each file of a declared table.

    Loads map fields by position, so only the header check can detect two swapped text columns.
    """
    reject_reason = when(is_data_record(), col("reason"))
    return union_all(
        parse_records(landing.records(table), schema)
        .groupBy("drop_folder", "file_name")
        .agg(
            lit(table).alias("table_name"),
            bool_or(header_text().eqNullSafe(",".join(schema.names))).alias(
                "header_ok"
            ),
            count_if(is_data_record()).alias("record_count"),
            *(
                count_if(reject_reason == code).alias(f"bad_{code}")
                for code in ("quoting", "field_count", "value")
            ),
            ratio(count(reject_reason), count_if(is_data_record())).alias(
                "rejected_share"
            ),
        )
        for table, schema in LANDED_TABLES.items()
    )


def inferred_types(landing: LandingZone) -> DataFrame:
    """Infer the narrowest type that fits every value in each column: `integer`, `float` or `text`.

    A single empty cell makes a column text; the counts show how many of its values are numeric.
    """
    integer_count = col("integer_cells")
    decimal_count = col("decimal_cells")
    cell_count = col("cell_count")
    inferred_type = (
        when(integer_count == cell_count, "integer")
        .when(integer_count + decimal_count == cell_count, "float")
        .otherwise("text")
    )
    counts = union_all(_cell_counts(landing, table) for table in LANDED_TABLES)
    return counts.filter(cell_count > 0).withColumn("inferred_type", inferred_type)


def _cell_counts(landing: LandingZone, table: str) -> DataFrame:
    schema = LANDED_TABLES[table]
    parsed_df = with_fields_by_position(
        landing.data_records(table).filter(is_well_formed_record(len(schema))), schema
    )
    column_stats = [
        struct(
            lit(table).alias("table_name"),
            lit(name).alias("column_name"),
            count("*").alias("cell_count"),
            count_if(col(name) == "").alias("empty_cells"),
            count_if(col(name).rlike(r"\A *+[+-]?[0-9]++ *+\z")).alias("integer_cells"),
            count_if(col(name).rlike(r"\A *+[+-]?[0-9]++\.[0-9]++ *+\z")).alias(
                "decimal_cells"
            ),
        )
        for name in schema.names
    ]
    return parsed_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def landing_file_routing(spark: SparkSession, location: str) -> DataFrame:
    """List an extract's landed files with their load tasks and target tables."""
    return file_routes(open_extract_landing_zone(spark, location))


def landed_file_health(spark: SparkSession, location: str) -> DataFrame:
    """Check an extract's landed files for header drift and records that would be rejected."""
    return file_health(open_extract_landing_zone(spark, location))


def csv_type_inference(spark: SparkSession, location: str) -> DataFrame:
    """Infer the column types of an extract's landed tables without sampling."""
    return inferred_types(open_extract_landing_zone(spark, location))
