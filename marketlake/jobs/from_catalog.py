"""Build, validate and publish using only Spark catalog names, with source tables loaded externally."""

from pyspark.sql import SparkSession

from marketlake.jobs.build import build_tables
from marketlake.jobs.etl import RunResult, TableWriteResult
from marketlake.jobs.publish import CONSUMER_TABLES, publish_each
from marketlake.quality.checks import AlertHandler, log_failure, validate_scorecard
from marketlake.quality.readiness import table_is_ready
from marketlake.sources.catalog import Catalog
from marketlake.sources.market import Market


def run_in_catalog(
    spark: SparkSession,
    source_db: str,
    target_db: str,
    alert: AlertHandler = log_failure,
) -> RunResult:
    """Overwrite the four analytical tables in `source_db` and the five consumer tables in `target_db`.

    `source_db` must contain the seven source tables or views under their lake names; they are not modified. Nothing
    is built if the sellers table is empty, and nothing is published unless the scorecard passes validation.
    """
    lake = Catalog(spark, source_db)
    warehouse = Catalog(spark, target_db)
    result = RunResult(lake, warehouse)
    if not table_is_ready(lake, "sellers"):
        return result.stop("the sellers table is empty")
    actions = build_tables(Market.of_lake(lake), lake, replace=True)
    result.written += [
        TableWriteResult("lake", table, reused=False) for table in actions
    ]
    if failed_checks := [
        check.check_name
        for check in validate_scorecard(lake, alert)
        if not check.passed
    ]:
        return result.stop(f"failed checks: {', '.join(failed_checks)}")

    warehouse.create()
    outcomes = publish_each(
        spark, CONSUMER_TABLES, lambda table: warehouse.write(table, lake.read(table))
    )
    result.written += [
        TableWriteResult("warehouse", outcome.table, reused=False)
        for outcome in outcomes
        if not outcome.error
    ]
    errors = [outcome.error for outcome in outcomes if outcome.error]
    return result.stop("; ".join(errors)) if errors else result
