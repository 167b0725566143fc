"""Incremental ETL job: ingest only newly landed files and rebuild only the tables they make stale.

Each table version records the files, exports or input versions it contains, and is committed atomically with
its rows. No separate checkpoint is needed: after an interruption, the next run picks up the remaining work.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlake.jobs.build import ANALYTICAL_TABLES, TABLE_DEPENDENCIES, shared_inputs
from marketlake.jobs.etl import RunResult, TableWriteResult
from marketlake.jobs.load import (
    clean_records,
    load_table,
    loaded_files,
    rejects_table_name,
    stage_parsed,
)
from marketlake.jobs.monthly import merge_orders
from marketlake.jobs.publish import CONSUMER_TABLES, publish_each
from marketlake.operators.frames import create_local_df
from marketlake.operators.lineage import scratch_scope
from marketlake.quality.checks import AlertHandler, log_failure, validate_scorecard
from marketlake.quality.readiness import table_is_ready
from marketlake.sources.csv_records import parse_records
from marketlake.sources.database import Database, open_database
from marketlake.sources.landing import LandingZone, open_landing_zone
from marketlake.sources.market import Market
from marketlake.sources.schemas import FILES, LANDED_TABLES, LOADABLE_TABLES, ORDERS
from marketlake.steps import Retry, run_in_parallel

UPDATES_TABLE = "order_updates"


def run_incremental(
    spark: SparkSession,
    landing: LandingZone | str,
    lake: Database | str,
    warehouse: Database | str,
    retry: Retry = Retry(),
    alert: AlertHandler = log_failure,
) -> RunResult:
    """Append new files by header name, merge their order exports, rebuild stale tables, validate and publish.

    Applies the same quality gates as the full job; blocked tables are left unchanged. The result lists all of the
    job's tables that exist after the run, marked `reused` if this run did not write them. Files are identified by
    folder and name, so a modified file is not reprocessed.
    """
    lake, warehouse = open_database(spark, lake), open_database(
        spark, warehouse, "warehouse"
    )
    tables = [("lake", lake, table) for table in [*LANDED_TABLES, *ANALYTICAL_TABLES]]
    tables += [("warehouse", warehouse, table) for table in CONSUMER_TABLES]
    previous_versions = [
        database.version_number(table) for _, database, table in tables
    ]
    result = RunResult(lake, warehouse)
    if stop_reason := _run_incremental_steps(
        open_landing_zone(spark, landing), lake, warehouse, retry, alert
    ):
        result.stop(stop_reason)
    for (layer, database, table), previous_version in zip(tables, previous_versions):
        if current_version := database.version_number(table):
            result.written.append(
                TableWriteResult(
                    layer, table, reused=current_version == previous_version
                )
            )
    return result


def append_new_files(landing: LandingZone, lake: Database, table: str) -> None:
    """Append records from files not yet loaded into the table. For `orders`, also merge the loaded exports."""
    if not lake.exists(table):
        load_table(landing, lake, table, by_name=True)
    _append_pending_rejects(lake, table)
    with scratch_scope():
        accepted_folders, notes = _stage_new_files(landing, lake, table)
    if table == "orders":
        export_folders = lake.folders(UPDATES_TABLE)
        unmerged_folders = sorted(
            {*export_folders} - {*lake.notes(table).get("merged", [])}
        )
        if notes or unmerged_folders:
            new_orders = lake.read_staged(ORDERS, accepted_folders)
            merge_orders(
                lake,
                lake.read_stored(UPDATES_TABLE, unmerged_folders),
                new_orders,
                notes | {"merged": export_folders},
            )
    elif notes:
        lake.append(table, accepted_folders, notes)
    _append_pending_rejects(lake, table)


def _run_incremental_steps(
    landing: LandingZone,
    lake: Database,
    warehouse: Database,
    retry: Retry,
    alert: AlertHandler,
) -> str | None:
    """Run the pipeline steps and return the reason for stopping, or None on success."""
    spark = lake.spark
    if not retry.run("looking for files", landing.has_csv):
        return f"no CSV file in {landing.location}"

    def ingest_table(table: str) -> None:
        for name in [UPDATES_TABLE, table] if table == "orders" else [table]:
            retry.run(f"loading {name}", partial(append_new_files, landing, lake, name))

    run_in_parallel(spark, LANDED_TABLES, ingest_table)
    if not table_is_ready(lake, "sellers"):
        return "the sellers table is empty"

    stale_tables = [
        table
        for table in ANALYTICAL_TABLES
        if lake.notes(table) != _input_versions(lake, TABLE_DEPENDENCIES[table])
    ]
    with shared_inputs(Market.of_lake(lake), stale_tables, retry) as market:

        def build_table(table: str) -> None:
            _write_if_stale(
                lake,
                table,
                lambda: ANALYTICAL_TABLES[table](market),
                lake,
                TABLE_DEPENDENCIES[table],
            )

        run_in_parallel(
            spark,
            stale_tables,
            lambda table: retry.run(f"writing {table}", partial(build_table, table)),
        )
    checks = retry.run("validating", lambda: validate_scorecard(lake, alert))
    if failed_checks := [check.check_name for check in checks if not check.passed]:
        return f"failed checks: {', '.join(failed_checks)}"

    def publish_table(table: str) -> None:
        _write_if_stale(warehouse, table, lambda: lake.read(table), lake, [table])

    outcomes = publish_each(spark, CONSUMER_TABLES, publish_table, retry)
    return "; ".join(outcome.error for outcome in outcomes if outcome.error) or None


def _input_versions(lake: Database, input_tables: Sequence[str]) -> dict:
    return {
        "inputs": {lake.path(name): lake.version_number(name) for name in input_tables}
    }


def _write_if_stale(
    target: Database,
    table: str,
    build_df: Callable[[], DataFrame],
    lake: Database,
    input_tables: Sequence[str],
) -> None:
    notes = _input_versions(lake, input_tables)
    if target.notes(table) != notes:
        with scratch_scope():
            target.write(table, build_df(), notes=notes)


def _stage_new_files(
    landing: LandingZone, lake: Database, table: str
) -> tuple[list[str], dict]:
    """Stage new files and return the accepted-record folders and commit notes; both are empty if no file is new."""
    processed_files = loaded_files(lake, table)
    landed_files = (
        landing.file_places()
        .filter(col("file_name") == landing.file_name(table))
        .distinct()
    )
    new_files = landed_files.join(processed_files, FILES.names, "anti").collect()
    if not new_files:
        return [], {}
    records = parse_records(
        landing.to_records(landing.scan_files(new_files)),
        LOADABLE_TABLES[table],
        by_name=True,
    )
    accepted_folders, rejected_folders = stage_parsed(
        lake, table, clean_records(table, records, lake.notes(table)["blank_as_null"])
    )
    manifest_folders = lake.stage(
        table,
        processed_files.union(
            create_local_df(lake.spark, new_files, FILES.toDDL())
        ).hint("rebalance"),
    )
    return accepted_folders, {
        "load": uuid.uuid4().hex,
        "files": manifest_folders,
        "rejected": rejected_folders,
    }


def _append_pending_rejects(lake: Database, table: str) -> None:
    """Append the latest load's rejects if pending. They commit after its accepted rows, so a run may stop in between."""
    notes = lake.notes(table)
    if (
        "rejected" in notes
        and lake.notes(rejects_table_name(table))["load"] != notes["load"]
    ):
        lake.append(
            rejects_table_name(table), notes["rejected"], {"load": notes["load"]}
        )
