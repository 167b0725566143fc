"""Parse CSV records into typed rows, tagging invalid records with a rejection reason.

Spark's CSV reader is permissive: it repairs quotes, pads short records and accepts `1e3` as a decimal.
Loads must be strict, so record structure and value formats are also validated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    from_csv,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, StructType

from marketlake.operators.lineage import materialize
from marketlake.sources.schemas import (
    BIGINT,
    CSV_RECORDS,
    DEGREES,
    FILES,
    INT,
    MONEY,
    REQUIRED_COLUMNS,
    TEXT,
    TIME,
    make_schema,
)

# Standard CSV: a doubled quote is the only escape. The last option defaults to NUL, which Spark
# would strip from the text, so use a Unicode noncharacter instead.
CSV_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": "\uffff"}

# The regex that a non-empty value of each type must match.
VALUE_PATTERNS = {
    INT: r"-?[0-9]{1,9}",
    BIGINT: r"[0-9]{1,18}",
    MONEY: r"-?[0-9]{1,10}(\.[0-9]{1,2})?",
    DEGREES: r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

REJECTED_SCHEMA = make_schema(
    drop_folder=TEXT,
    file_name=TEXT,
    record_no=INT,
    reason=TEXT,
    bad_column=TEXT,
    record_text=TEXT,
)

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def is_well_formed_record(field_count: int | None = None) -> Column:
    """Check that `record_text` is standard CSV, with exactly `field_count` fields if specified."""
    quantifier = "*+" if field_count is None else f"{{{field_count - 1}}}+"
    return col("record_text").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}\z"
    )


def fields() -> Column:
    """Split `record_text` into an array of fields, preserving quotes; null if it is not standard CSV."""
    return when(
        is_well_formed_record(),
        regexp_extract_all(
            concat("record_text", lit(",")), lit(f"({_FIELD_PATTERN}),")
        ),
    )


def unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def with_fields_by_position(
    records: DataFrame, schema: StructType, is_well_formed: Column | None = None
) -> DataFrame:
    """Add the schema's columns as raw strings, mapped by position. An empty field is '', never null.

    Only records matching `is_well_formed` are parsed, because the parser fails on records with too many fields.
    """
    # Prepend an empty field so the reader cannot treat the first character as a byte order mark.
    string_schema = ", ".join(f"{name} string" for name in ["_lead", *schema.names])
    text = concat(lit(","), "record_text")
    parsed = from_csv(
        text if is_well_formed is None else when(is_well_formed, text),
        string_schema,
        CSV_OPTIONS,
    )
    return records.withColumn("_cells", parsed).select(
        *records.columns,
        *(coalesce(col("_cells")[name], lit("")).alias(name) for name in schema.names),
    )


def parse_file_headers(records: DataFrame) -> DataFrame:
    """Return each file's `header` as trimmed, lowercase names; null if its quoting is malformed. Triggers a Spark job."""
    text_without_bom = regexp_replace("record_text", r"\A\x{FEFF}", "")
    header_records = records.filter(col("record_no") == 0).withColumn(
        "record_text", text_without_bom
    )
    column_names = transform(fields(), lambda field: lower(trim(unquote(field))))
    return materialize(
        header_records.select(*FILES.names, column_names.alias("header"))
    )


def with_fields_by_name(
    records: DataFrame, headers: DataFrame, column_mapping: dict[str, str]
) -> DataFrame:
    """Add each column in `column_mapping` as a string, from the first field with the mapped header name; null if absent.

    `_fault` is `header` if the file has no header in `headers`, otherwise `quoting` or `field_count` if either applies.
    """
    positions = array(
        *(
            array_position("header", name).cast("int") - 1
            for name in column_mapping.values()
        )
    )
    layout = struct(positions.alias("places"), size("header").alias("width"))
    layouts = headers.dropna(subset="header").select(
        *FILES.names, layout.alias("_layout")
    )
    parse_error = (
        when(col("_layout").isNull(), "header")
        .when(col("_fields").isNull(), "quoting")
        .when(size("_fields") != col("_layout.width"), "field_count")
    )
    values = transform(
        "_layout.places", lambda position: unquote(get("_fields", position))
    )
    return (
        records.join(layouts, FILES.names, "left")
        .withColumn("_fields", fields())
        .withColumns({"_fault": parse_error, "_cells": values})
        .select(
            *records.columns,
            "_fault",
            *(col("_cells")[i].alias(name) for i, name in enumerate(column_mapping)),
        )
    )


def parse_records(
    records: DataFrame, schema: StructType, by_name: bool = False
) -> DataFrame:
    """Parse every record into the schema's typed columns, setting `reason` and `bad_column` on rejected records.

    Fields are mapped by position or, with `by_name`, by each file's header; in that mode the whole file is rejected if
    its header is missing, malformed or lacks a column. The reason is `header`, `quoting`, `field_count` or
    `value`, whichever applies first. Empty numbers and timestamps become null, but are rejected in `REQUIRED_COLUMNS`.
    """
    if by_name:
        valid_headers = parse_file_headers(records).filter(
            size(array_except(lit(schema.names), "header")) == 0
        )
        parsed_df = with_fields_by_name(
            records, valid_headers, {name: name for name in schema.names}
        )
    else:
        parse_error = when(
            ~is_well_formed_record(len(schema)),
            when(is_well_formed_record(), "field_count").otherwise("quoting"),
        )
        parsed_df = with_fields_by_position(
            records.withColumn("_fault", parse_error), schema, col("_fault").isNull()
        )
    typed_columns = [field.name for field in schema if field.dataType != TEXT]
    parsed_df = parsed_df.withColumns(
        {
            f"_{name}": _parse_value(col(name), schema[name].dataType)
            for name in typed_columns
        }
    )
    invalid_columns = [
        when(col(f"_{c}").isNull() & ((col(c) != "") | lit(c in REQUIRED_COLUMNS)), c)
        for c in typed_columns
    ]
    bad_column = when(
        col("_fault").isNull(), coalesce(*invalid_columns, lit(None).cast("string"))
    )
    reason = coalesce("_fault", when(bad_column.isNotNull(), "value"))
    return parsed_df.select(
        *CSV_RECORDS.names,
        reason.alias("reason"),
        bad_column.alias("bad_column"),
        *(
            col(f"_{name}" if name in typed_columns else name).alias(name)
            for name in schema.names
        ),
    )


def _parse_value(raw_value: Column, data_type: DataType) -> Column:
    return when(
        raw_value.rlike(rf"\A{VALUE_PATTERNS[data_type]}\z"),
        raw_value.try_cast(data_type),
    )
