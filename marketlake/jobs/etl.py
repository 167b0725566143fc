"""End-to-end ETL: load landing zone files into the lake, build analytical tables, validate and publish.

Every table is tagged with the id of the run that wrote it. The next call resumes an unfinished
run and skips the tables tagged with its id, unless the landing zone files have changed in the
meantime.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from marketlake.jobs.build import ANALYTICAL_TABLES, shared_inputs
from marketlake.jobs.load import load_table
from marketlake.jobs.publish import CONSUMER_TABLES, publish
from marketlake.operators.frames import create_local_df, union_all
from marketlake.quality.checks import AlertHandler, log_failure, validate_scorecard
from marketlake.quality.measures import total_amount, null_cells
from marketlake.quality.readiness import table_is_ready
from marketlake.sources.catalog import Catalog
from marketlake.sources.database import Database, open_database
from marketlake.sources.landing import (
    LandingZone,
    open_extract_landing_zone,
    open_landing_zone,
)
from marketlake.sources.market import Market
from marketlake.sources.schemas import LANDED_TABLES
from marketlake.steps import Retry, run_in_parallel

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "layer string, table_name string, row_count long, amount decimal(22,2), null_cells long, reused boolean"


class TableWriteResult(NamedTuple):
    """A completed table write. `reused` is true if an earlier attempt wrote the table."""

    layer: str
    table: str
    reused: bool


@dataclass
class RunResult:
    """The tables a run wrote and, if it stopped early, the reason."""

    lake: Database | Catalog
    warehouse: Database | Catalog
    written: list[TableWriteResult] = field(default_factory=list)
    stopped_by: str | None = None

    def report(self) -> DataFrame:
        """Read back each written table and report its row count, total amount and null cell count."""
        return union_all(
            [
                create_local_df(self.lake.spark, [], _REPORT_SCHEMA),
                *map(self._measured, self.written),
            ]
        )

    def _measured(self, write_result: TableWriteResult) -> DataFrame:
        database = self.lake if write_result.layer == "lake" else self.warehouse
        df = database.read(write_result.table)
        return df.agg(
            lit(write_result.layer).alias("layer"),
            lit(write_result.table).alias("table_name"),
            count("*").alias("row_count"),
            total_amount(write_result.table).alias("amount"),
            null_cells(df).alias("null_cells"),
            lit(write_result.reused).alias("reused"),
        )

    def stop(self, reason: str) -> "RunResult":
        log.error("the run stops: %s", reason)
        self.stopped_by = reason
        return self


def run_etl(
    spark: SparkSession,
    landing: LandingZone | str,
    lake: Database | str | None,
    warehouse: Database | str | None,
    retry: Retry = Retry(),
    alert: AlertHandler = log_failure,
) -> RunResult:
    """Run the ETL pipeline, or resume an interrupted run.

    The run stops early if the landing zone has no CSV files, no sellers were loaded, or the scorecard
    fails a data quality check. A load or build that exhausts its retries raises `StepFailedError`.
    """
    landing = open_landing_zone(spark, landing)
    lake, warehouse = open_database(spark, lake), open_database(
        spark, warehouse, "warehouse"
    )
    result = RunResult(lake, warehouse)
    if not retry.run("looking for files", landing.has_csv):
        return result.stop(f"no CSV file in {landing.location}")

    run = _ResumableRun(lake, f"{landing.prefix}/{landing.fingerprint()}")
    metadata = {"run": run.id}

    def write_to_lake(
        tables: Iterable[str], write_table: Callable[[str], object]
    ) -> None:
        def write_if_needed(table: str) -> TableWriteResult:
            reused = run.has_written(lake, table)
            if not reused:
                retry.run(f"writing {table}", lambda: write_table(table))
            return TableWriteResult("lake", table, reused)

        result.written += run_in_parallel(spark, tables, write_if_needed)

    write_to_lake(
        LANDED_TABLES, lambda table: load_table(landing, lake, table, metadata)
    )
    if not table_is_ready(lake, "sellers"):
        return result.stop("the sellers table is empty")

    tables_to_build = [
        table for table in ANALYTICAL_TABLES if not run.has_written(lake, table)
    ]
    with shared_inputs(Market.of_lake(lake), tables_to_build, retry) as market:
        write_to_lake(
            ANALYTICAL_TABLES,
            lambda table: lake.write(
                table, ANALYTICAL_TABLES[table](market), notes=metadata
            ),
        )
    checks = retry.run("validating", lambda: validate_scorecard(lake, alert))
    if failed_checks := [check.check_name for check in checks if not check.passed]:
        return result.stop(f"failed checks: {', '.join(failed_checks)}")

    pending = [
        table for table in CONSUMER_TABLES if not run.has_written(warehouse, table)
    ]
    outcomes = publish(lake, warehouse, pending, retry, metadata)
    errors = {outcome.table: outcome.error for outcome in outcomes if outcome.error}
    published = [table for table in CONSUMER_TABLES if table not in errors]
    result.written += [
        TableWriteResult("warehouse", table, reused=table not in pending)
        for table in published
    ]
    if errors:
        return result.stop("; ".join(errors.values()))
    run.finish()
    return result


class _ResumableRun:
    """Resumes the lake's last run if it is unfinished and has the same input; otherwise starts a new run."""

    def __init__(self, lake: Database, input_id: str):
        self._files = lake.files
        runs_dir = f"{lake.root}/_runs"
        run_count = self._files.count(f"{runs_dir}/*.started")
        self._marker = f"{runs_dir}/{run_count}"
        last_run = (
            json.loads(self._files.read_text(f"{self._marker}.started"))
            if run_count
            else {}
        )
        if last_run.get("input") == input_id and not self._files.exists(
            f"{self._marker}.finished"
        ):
            self.id = last_run["id"]
            log.info("resuming run %s", self.id)
        else:
            self.id = uuid.uuid4().hex
            self._marker = f"{runs_dir}/{run_count + 1}"
            self._files.create_text(
                f"{self._marker}.started",
                json.dumps({"id": self.id, "input": input_id}),
            )

    def has_written(self, database: Database, table: str) -> bool:
        return database.notes(table).get("run") == self.id

    def finish(self) -> None:
        self._files.create_text(f"{self._marker}.finished", "")


def etl_full_run(
    spark: SparkSession,
    location: str,
    lake: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the full ETL pipeline on an extract's raw records and report on every table written."""
    return (
        run_etl(spark, open_extract_landing_zone(spark, location), lake, warehouse)
        .report()
        .drop("null_cells", "reused")
    )
