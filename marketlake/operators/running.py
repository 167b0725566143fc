"""Running aggregates and lagged values within groups of any size.

A window function processes each group in one task. Here, groups too large for that are range
partitioned by the sort order. The window is evaluated on each range separately, then combined with
the group's aggregates from the other ranges. The results match those of a plain window function.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from marketlake.functions.numbers import as_column
from marketlake.operators.joins import join_group_aggregates
from marketlake.operators.lineage import materialize, materialize_with_count
from marketlake.operators.skew import find_hot_keys

Order = Sequence[Column | str]

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregate over a window frame, with functions to merge partial results across range partitions."""

    value: Column
    frame: tuple[int, int]
    aggregate: Callable[[Column], Column]
    of_range: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum up to and including the current row."""
    return WindowMeasure(
        as_column(value), _CUMULATIVE_FRAME, F.sum, F.sum, _null_safe_add
    )


def running_count() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return running_sum(lit(1))


def running_max(value: Column | str) -> WindowMeasure:
    return WindowMeasure(as_column(value), _CUMULATIVE_FRAME, F.max, F.max, greatest)


def running_min(value: Column | str) -> WindowMeasure:
    return WindowMeasure(as_column(value), _CUMULATIVE_FRAME, F.min, F.min, least)


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""
    return WindowMeasure(
        as_column(value), _UNBOUNDED_FRAME, F.sum, F.sum, _null_safe_add
    )


def group_count() -> WindowMeasure:
    return group_sum(lit(1))


def previous_non_null(value: Column | str) -> WindowMeasure:
    """Return a measure for the last non-null value before the row. Wrap the value in a struct to include nulls."""
    return WindowMeasure(
        as_column(value),
        _PRECEDING_FRAME,
        lambda column: last(column, ignorenulls=True),
        lambda column: max_by(column, when(column.isNotNull(), col("_position"))),
        coalesce,
    )


class WindowEvaluator(Protocol):
    """A callable that adds `measures` as columns, evaluated within each group in the given order."""

    def __call__(
        self, rows: DataFrame, order: Order, **measures: WindowMeasure
    ) -> DataFrame: ...


def with_window_measures(
    rows: DataFrame, by: Sequence[str], order: Order, **measures: WindowMeasure
) -> DataFrame:
    """Add `measures`, evaluated within each group of `by` in the given order. Triggers a Spark job when called.

    `order` should be unique within a group, because tied rows stay in the same range partition.
    """
    return apply_per_group(
        rows, by, lambda df, evaluator: evaluator(df, order, **measures)
    )


def apply_per_group(
    rows: DataFrame,
    by: Sequence[str],
    compute: Callable[[DataFrame, WindowEvaluator], DataFrame],
) -> DataFrame:
    """Like `with_window_measures`, but for multiple passes that share one shuffle of the non-skewed groups.

    `compute` receives a DataFrame of complete groups and a `WindowEvaluator`, which differs for hot keys.
    """
    materialized, row_count = materialize_with_count(rows)
    window_evaluator = partial(_evaluate_with_windows, by)
    range_evaluator = partial(_evaluate_with_range_partitions, by)
    if not by:
        return compute(materialized, range_evaluator)
    hot_keys = find_hot_keys(materialized, row_count, by)
    if hot_keys is None:
        return compute(materialized, window_evaluator)
    non_skewed = compute(
        join_group_aggregates(materialized, broadcast(hot_keys), by, "anti"),
        window_evaluator,
    )
    return non_skewed.unionByName(
        compute(
            join_group_aggregates(materialized, broadcast(hot_keys), by, "semi"),
            range_evaluator,
        )
    )


def _evaluate_with_windows(
    by: Sequence[str], rows: DataFrame, order: Order, **measures: WindowMeasure
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    return rows.withColumns(
        {
            name: _aggregate_over_window(measure, window)
            for name, measure in measures.items()
        }
    )


def _evaluate_with_range_partitions(
    by: Sequence[str], rows: DataFrame, order: Order, **measures: WindowMeasure
) -> DataFrame:
    # Range boundaries are sampled, so materialize to ensure that both reads below see the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    keys = [*by, "_range"]
    cross_range_window = Window.partitionBy(*by).orderBy("_range")
    other_range_aggs = [
        _aggregate_other_ranges(measure, col(f"_of_{name}"), cross_range_window).alias(
            f"_elsewhere_{name}"
        )
        for name, measure in measures.items()
    ]
    corrections = (
        partitioned.groupBy(*keys)
        .agg(
            *(
                measure.of_range(measure.value).alias(f"_of_{name}")
                for name, measure in measures.items()
            )
        )
        .select(
            *keys,
            *other_range_aggs,
            count("*")
            .over(cross_range_window.rowsBetween(*_UNBOUNDED_FRAME))
            .alias("_ranges"),
        )
        .filter(col("_ranges") > 1)
    )
    # Only a range's first and last groups can span ranges, so this broadcasts at most two rows per shuffle partition.
    joined = join_group_aggregates(partitioned, broadcast(corrections), keys)
    local_window = Window.partitionBy(*keys).orderBy("_position")
    return joined.select(
        *rows.columns,
        *(
            measure.combine(
                _aggregate_over_window(measure, local_window), col(f"_elsewhere_{name}")
            ).alias(name)
            for name, measure in measures.items()
        ),
    )


def _aggregate_other_ranges(
    measure: WindowMeasure, partial_agg: Column, window: WindowSpec
) -> Column:
    if measure.frame == _UNBOUNDED_FRAME:
        return measure.aggregate(partial_agg).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ) - coalesce(partial_agg, lit(0))
    return measure.aggregate(partial_agg).over(window.rowsBetween(*_PRECEDING_FRAME))


def _aggregate_over_window(measure: WindowMeasure, window: WindowSpec) -> Column:
    return measure.aggregate(measure.value).over(window.rowsBetween(*measure.frame))


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
