"""Parallel parsing of CSV files into records, with support for newlines in quoted fields.

Spark's `multiLine` option reads each file in a single task. This module reads files as text lines,
in as many input splits as their size requires, and reassembles only the multiline records.

Whether a line starts inside quotes depends on all preceding lines. However, a line can only preserve that
state, toggle it, or reset it to a fixed value, and the same holds for a whole split. Each split's initial
state can therefore be derived from one summary row per split, after which splits are parsed independently.
Only those summaries are materialized. Splits without multiline records are read directly from the file.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)

from marketlake.functions.numbers import zero_if_null
from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Broadcast the metadata for up to this many splits to avoid shuffling the lines.
BROADCAST_SPLITS = 500_000

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_FILE_KEY = ["drop_folder", "file_name"]
_SPLIT_KEY = [*_FILE_KEY, "split"]
_RECORD_KEY = [*_FILE_KEY, "record_no"]
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_CLOSES_MID_FIELD_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"(?!,|\r?\z)'


def lines_to_records(raw_lines: DataFrame) -> DataFrame:
    """Assemble the lines of whole files into records, numbered from 0 per file. Triggers Spark jobs when called.

    `raw_lines` must come directly from a text scan, in scan order, with `drop_folder`, `file_name`, `split` (offset)
    and `line`. A record may span any number of lines. If a quote is still open at EOF, the line that opened it
    becomes its own record and parsing resumes on the next line. A quote is also malformed if it closes mid-field
    on a later line; each line up to that point then becomes its own record.
    """
    spark = raw_lines.sparkSession
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        # The files are scanned twice, and by default their splits would change with the number of executors.
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    line_metadata = {
        "line_id": monotonically_increasing_id(),
        "opens": _ends_in_quotes(col("line")),
    }
    lines = _with_quote_transitions(raw_lines.withColumns(line_metadata))
    splits, split_count, has_multiline = materialize_with_metrics(
        _compute_split_states(lines), count("*"), bool_or("wraps")
    )
    in_range = col("line_id").between(
        col("first_id"), col("first_id") + col("lines") - 1
    )
    line_no = when(in_range, col("line_id") + col("offset")).otherwise(
        raise_error("the splits have changed")
    )
    lines = lines.join(
        _broadcast_if_few_splits(splits, split_count), _SPLIT_KEY, "left"
    ).withColumn("line_no", line_no)
    return (
        _merge_multiline_records(lines, splits)
        if has_multiline
        else _records(lines.withColumnRenamed("line_no", "record_no"))
    )


def _merge_multiline_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    states = _with_quote_state(
        lines.filter("wraps"), _within_split_window(), col("entry")
    )
    closes_mid_field = (col("inside") == 1) & col("line").rlike(
        _CLOSES_MID_FIELD_PATTERN
    )
    parsed, malformed_count = materialize_with_count(
        _with_continuation_count(states), closes_mid_field
    )
    if malformed_count:
        parsed = materialize(
            _with_continuation_count(
                _split_malformed_records(
                    _make_record_numberer(splits, parsed)(parsed), closes_mid_field
                )
            )
        )
    add_record_no = _make_record_numberer(splits, parsed)
    is_multiline = (col("inside") == 1) | col("opens")
    passthrough_lines = lines.filter("wraps IS NOT TRUE").withColumn(
        "continued", lit(0)
    )
    return (
        _records(add_record_no(passthrough_lines))
        .union(_records(add_record_no(parsed.filter(~is_multiline))))
        .union(_records(_joined(add_record_no(parsed.filter(is_multiline)))))
    )


def _with_continuation_count(states: DataFrame) -> DataFrame:
    """Add `continued`, the running count of continuation lines within each split."""
    continuation_count = F.sum("inside").over(_within_split_window()).alias("continued")
    return states.select(
        *_SPLIT_KEY, "line_no", "line", "opens", "inside", continuation_count
    )


def _make_record_numberer(
    splits: DataFrame, parsed: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds `record_no`: the line number minus the running count of continuation lines."""
    prior_continuations = _materialize_split_stats(
        splits.select(*_SPLIT_KEY, lit(0).alias("inside"))
        .union(parsed.select(*_SPLIT_KEY, "inside"))
        .groupBy(*_SPLIT_KEY)
        .agg(F.sum("inside").alias("lines"))
        .select(
            *_SPLIT_KEY,
            _sum_preceding("lines", _across_splits_window()).alias("continued_before"),
        )
    )
    record_no = col("line_no") - col("continued") - col("continued_before")
    return lambda lines: lines.join(prior_continuations, _SPLIT_KEY).withColumn(
        "record_no", record_no
    )


def _split_malformed_records(lines: DataFrame, is_malformed: Column) -> DataFrame:
    """Split a record into single-line records if any of its lines matches `is_malformed`."""
    malformed_records = (
        lines.filter(is_malformed).groupBy(*_RECORD_KEY).agg(count("*").alias("faults"))
    )
    is_valid = col("faults").isNull()
    return join_group_aggregates(lines, malformed_records, _RECORD_KEY).withColumns(
        {
            "opens": col("opens") & is_valid,
            "inside": col("inside") * is_valid.cast("int"),
        }
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add each line's quote state transition: the value it resets to (`settles`), if any, or a toggle (`flip`)."""
    opens_quote = col("opens")
    stays_open = _ends_in_quotes(concat(lit('"'), "line"))
    return lines.withColumns(
        {
            "settles": when(opens_quote == stays_open, opens_quote.cast("int")),
            "flip": (opens_quote & ~stays_open).cast("int"),
        }
    )


def _compute_split_states(lines: DataFrame) -> DataFrame:
    """Compute each split's line count, line `offset`, initial quote state (`entry`) and multiline flag (`wraps`)."""
    reset_line_id = when(col("settles").isNotNull(), col("line_id"))
    summaries = _summarize_splits(
        lines,
        bool_or("opens").alias("opens"),
        max_by("settles", reset_line_id).alias("settles"),
        coalesce(F.max(reset_line_id), lit(-1)).alias("settled_at"),
        collect_list(when(col("flip") == 1, col("line_id"))).alias("flipped_at"),
    )
    toggles_since_reset = size(
        F.filter("flipped_at", lambda line_id: line_id > col("settled_at"))
    )
    states = _with_quote_state(
        summaries.withColumn("flip", toggles_since_reset),
        _across_splits_window(),
        lit(0),
    )
    has_multiline = (col("inside") == 1) | col("opens")
    return states.select(
        *_SPLIT_KEY,
        "first_id",
        "lines",
        "offset",
        col("inside").alias("entry"),
        has_multiline.alias("wraps"),
    )


def _with_quote_state(
    transitions: DataFrame, order: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add `inside` (1 if a line or split starts inside quotes), derived from the last reset and the toggles since."""
    toggles = col("flips_before")
    last_reset = last(col("settles") - toggles, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_toggle_counts = transitions.withColumn(
        "flips_before", _sum_preceding("flip", order)
    )
    return with_toggle_counts.withColumn(
        "inside", (coalesce(last_reset, initial_state) + toggles) % 2
    )


def _summarize_splits(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate lines by split. IDs are consecutive within a split, so `line_id + offset` is the file line number."""
    return (
        lines.groupBy(*_SPLIT_KEY)
        .agg(F.min("line_id").alias("first_id"), count("*").alias("lines"), *extra_aggs)
        .withColumn(
            "offset", _sum_preceding("lines", _across_splits_window()) - col("first_id")
        )
    )


def _materialize_split_stats(split_stats: DataFrame) -> DataFrame:
    return _broadcast_if_few_splits(*materialize_with_count(split_stats))


def _broadcast_if_few_splits(split_stats: DataFrame, split_count: int) -> DataFrame:
    return broadcast(split_stats) if split_count <= BROADCAST_SPLITS else split_stats


def _joined(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record whose quotes are closed.

    If a quote is unterminated at EOF, so is any opened after it, and each of those lines becomes its own record.
    """
    closes_quote = (col("inside") == 1) & ~_ends_in_quotes(concat(lit('"'), "line"))
    bounds = lines.groupBy(*_RECORD_KEY).agg(
        F.min("line_no").alias("first_line"), bool_or(closes_quote).alias("closed")
    )
    record_offset = when(col("closed"), 0).otherwise(col("line_no") - col("first_line"))
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    return (
        join_group_aggregates(lines, bounds, _RECORD_KEY)
        .groupBy(*_FILE_KEY, (col("record_no") + record_offset).alias("record_no"))
        .agg(array_join(sorted_lines.getField("line"), "\n").alias("line"))
    )


def _records(rows: DataFrame) -> DataFrame:
    line = col("line")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return rows.select(
        *_FILE_KEY, col("record_no").cast("int"), stripped_line.alias("record_text")
    )


def _ends_in_quotes(line: Column) -> Column:
    return when(line.contains('"'), line.rlike(_ENDS_IN_QUOTES_PATTERN)).otherwise(
        False
    )


def _within_split_window() -> WindowSpec:
    return Window.partitionBy(*_SPLIT_KEY).orderBy("line_no")


def _across_splits_window() -> WindowSpec:
    return Window.partitionBy(*_FILE_KEY).orderBy("split")


def _sum_preceding(column: str, order: WindowSpec) -> Column:
    return zero_if_null(
        F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, -1))
    )
