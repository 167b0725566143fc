"""Data quality checks that a table must pass before it is published."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from marketlake.operators.frames import create_local_df
from marketlake.plans.seller_scorecard import sellers_performance
from marketlake.sources.catalog import Catalog
from marketlake.sources.database import Database, open_database
from marketlake.sources.market import read_market

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A check that a column aggregate is between `low` and `high`, inclusive. A null aggregate fails."""

    name: str
    column: str
    aggregate: Callable[[str], Column]
    low: float
    high: float


class CheckResult(NamedTuple):
    check_name: str
    column_name: str
    observed: float | None
    passed: bool
    rows_checked: int


AlertHandler = Callable[[CheckResult], None]


def null_count(column: str) -> Column:
    return count_if(col(column).isNull())


SCORECARD_CHECKS = (
    Check("seller_id_not_null", "seller_id", null_count, 0, 0),
    Check("score_max_in_range", "avg_review_score", F.max, 0, 5),
    Check("score_min_in_range", "avg_review_score", F.min, 0, 5),
)


def log_failure(result: CheckResult) -> None:
    log.error(
        "check %s failed: %s gave %s",
        result.check_name,
        result.column_name,
        result.observed,
    )


def run_checks(
    df: DataFrame, checks: Sequence[Check], alert: AlertHandler = log_failure
) -> list[CheckResult]:
    """Evaluate all checks in a single pass over the table, and call `alert` for each failure."""
    row_count, *observed = df.agg(
        count("*"), *(c.aggregate(c.column).cast("double") for c in checks)
    ).first()
    results = [
        CheckResult(
            check.name,
            check.column,
            value,
            value is not None and check.low <= value <= check.high,
            row_count,
        )
        for check, value in zip(checks, observed)
    ]
    for result in results:
        if not result.passed:
            alert(result)
    return results


def validate_scorecard(
    lake: Database | Catalog, alert: AlertHandler = log_failure
) -> list[CheckResult]:
    """Check that the stored scorecard has no null seller ids and that mean scores are between 0 and 5."""
    return run_checks(lake.read("sellers_performance"), SCORECARD_CHECKS, alert)


def build_check_report(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    all_passed = all(result.passed for result in results)
    return create_local_df(
        spark,
        [(*result, all_passed) for result in results],
        "check_name string, column_name string, observed double, passed boolean, rows_checked long, all_passed boolean",
    )


def validate_sellers_performance(
    spark: SparkSession,
    location: str,
    lake: str | None = None,
    alert: AlertHandler = log_failure,
) -> DataFrame:
    """Return a validation report for the lake's scorecard, building the scorecard first if it does not exist."""
    database = open_database(spark, lake)
    if not database.exists("sellers_performance"):
        database.write(
            "sellers_performance",
            sellers_performance(read_market(spark, location, every_copy=True)),
        )
    return build_check_report(spark, validate_scorecard(database, alert))
