"""End-to-end ETL tests: quality gates, retries, and resuming an interrupted run."""

import pytest
from pyspark.sql.functions import lit

from marketlake.cli import main
from marketlake.jobs.build import ANALYTICAL_TABLES, build_tables
from marketlake.jobs.etl import run_etl
from marketlake.quality.readiness import InputNotReadyError
from marketlake.reports.sales import monthly_sales_summary
from marketlake.sources.database import Database
from marketlake.sources.market import read_market
from marketlake.sources.schemas import LANDED_TABLES
from marketlake.steps import Retry, StepFailedError
from tests.compare import assert_matches_sql
from tests.markets import MINIMAL_MARKET_CSV, make_landed_records, write_files

IMMEDIATE_RETRY = Retry(delay_seconds=0)


class SimulatedCrash(BaseException):
    """Simulates process termination."""


class FaultyDatabase(Database):
    """Raises the given errors, one per attempt, after the files for `table` are staged but before they are committed."""

    def __init__(self, database: Database, table: str, *errors: BaseException):
        super().__init__(database.spark, database.root)
        self.table, self.errors = table, list(errors)

    def stage(self, name, df, partition_by=None):
        folders = super().stage(name, df, partition_by)
        if name == self.table and self.errors:
            raise self.errors.pop()
        return folders


@pytest.fixture
def land(tmp_path):
    def write_landing_files(folder: str = "drop", **overrides: list[str]) -> str:
        tables = {**MINIMAL_MARKET_CSV, **overrides} if folder == "drop" else overrides
        records = [
            record
            for table, texts in tables.items()
            for record in make_landed_records(table, texts, folder)
        ]
        return write_files(tmp_path / "landing", records)

    return write_landing_files


def test_interrupted_run_resumes_without_rebuilding_tables(
    spark, awkward, lake, warehouse
):
    landing = f"{awkward}/csv_records.parquet"
    with pytest.raises(SimulatedCrash):
        run_etl(
            spark,
            landing,
            FaultyDatabase(lake, "customer_experience", SimulatedCrash()),
            warehouse,
            IMMEDIATE_RETRY,
        )
    assert not lake.exists("customer_experience") and not warehouse.tables()

    result = run_etl(spark, landing, lake.root, warehouse.root)
    assert result.stopped_by is None
    rebuilt_tables = {
        entry.table
        for entry in result.written
        if entry.layer == "lake" and not entry.reused
    }
    assert rebuilt_tables == {"customer_experience"}
    assert all(
        lake.version_number(table) == 1
        for table in [*LANDED_TABLES, *ANALYTICAL_TABLES]
    )
    assert_matches_sql(
        result.report().drop("null_cells", "reused"), awkward, "{{etl_full_run}}"
    )


def test_failing_step_is_attempted_three_times(spark, land, lake, warehouse):
    landing = land()
    with pytest.raises(StepFailedError, match="writing sellers failed after 3"):
        run_etl(
            spark,
            landing,
            FaultyDatabase(lake, "sellers", *[OSError("disk")] * 3),
            warehouse,
            IMMEDIATE_RETRY,
        )
    flaky_lake = FaultyDatabase(lake, "sellers", *[OSError("disk")] * 2)
    broken_warehouse = FaultyDatabase(warehouse, "customers", *[OSError("full")] * 3)
    assert (
        "publishing customers failed"
        in run_etl(
            spark, landing, flaky_lake, broken_warehouse, IMMEDIATE_RETRY
        ).stopped_by
    )

    final_run = run_etl(spark, landing, lake, warehouse)
    assert [entry[:2] for entry in final_run.written if not entry.reused] == [
        ("warehouse", "customers")
    ]


def test_nothing_is_loaded_until_a_csv_file_lands(spark, tmp_path, lake, warehouse):
    assert (
        "no CSV file"
        in run_etl(spark, str(tmp_path / "landing"), lake, warehouse).stopped_by
    )
    landing = write_files(
        tmp_path / "landing",
        make_landed_records("orders", [], name="shop_orders_dataset.csv.tmp"),
    )
    assert run_etl(spark, landing, lake, warehouse).report().isEmpty()
    assert not lake.tables()


def test_new_files_start_new_run_after_quality_gate_failure(
    spark, land, lake, warehouse
):
    blocked_run = run_etl(spark, land(sellers=[]), lake, warehouse)
    assert (
        blocked_run.stopped_by == "the sellers table is empty"
        and len(blocked_run.written) == 7
    )
    successful_run = run_etl(
        spark, land("late", sellers=MINIMAL_MARKET_CSV["sellers"]), lake, warehouse
    )
    assert successful_run.stopped_by is None and not any(
        entry.reused for entry in successful_run.written
    )


def test_failed_quality_check_alerts_and_blocks_publishing(
    spark, land, lake, warehouse
):
    alerts = []
    result = run_etl(
        spark,
        land(order_reviews=["r1,o1,10,,,,"]),
        lake,
        warehouse,
        alert=alerts.append,
    )
    failed_checks = [(alert.check_name, alert.observed) for alert in alerts]
    assert failed_checks == [("score_max_in_range", 10), ("score_min_in_range", 10)]
    assert result.stopped_by and not warehouse.tables()
    assert main(["publish", "--lake", lake.root, "--warehouse", warehouse.root]) == 1


def test_build_keeps_existing_tables_unless_replace_is_set(spark, awkward, lake):
    market = read_market(spark, awkward)
    lake.write("paid_orders", spark.range(1))
    assert list(build_tables(market, lake).values()) == [
        "kept",
        "created",
        "created",
        "created",
    ]
    assert set(build_tables(market, lake).values()) == {"kept"}
    assert lake.read("paid_orders").columns == ["id"]
    assert set(build_tables(market, lake, replace=True).values()) == {"replaced"}
    with pytest.raises(InputNotReadyError):
        build_tables(market.replacing(sellers=market.sellers.filter(lit(False))), lake)
