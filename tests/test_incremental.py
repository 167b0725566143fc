"""Tests for the incremental job and the catalog-based jobs. All records are synthetic."""

import uuid

import pytest
from pyspark.sql.functions import raise_error

from marketlake.cli import main
from marketlake.jobs.build import ANALYTICAL_TABLES
from marketlake.jobs.etl import run_etl
from marketlake.jobs.incremental import append_new_files, run_incremental
from marketlake.jobs.load import load_tables, loaded_files, rejected_records
from marketlake.operators.frames import create_local_df
from marketlake.sources.catalog import Catalog
from marketlake.sources.database import Database
from marketlake.sources.landing import open_landing_zone
from marketlake.sources.market import Market
from marketlake.sources.schemas import LANDED_TABLES
from tests.compare import collect_sorted_rows
from tests.markets import MINIMAL_MARKET_CSV, make_landed_records, write_files

INITIAL_RECORDS = [
    record
    for table, texts in MINIMAL_MARKET_CSV.items()
    for record in make_landed_records(table, texts)
]
UPDATE_RECORDS = make_landed_records(
    "order_updates",
    [
        "7,2024-01-01 00:00:00,o1,c1,canceled,,,,,",
        "8,2024-01-01 00:00:00,o2,c1,shipped,2023-03-01 00:00:00,,,,",
        "9,2024-01-01 00:00:00,o3,c1,created,,,,,",
        "-1,2024-01-01 00:00:00,o1,c1,signed id,,,,,",
        "10,,o1,c1,no export time,,,,,",
    ],
    "exports",
)
TIED_UPDATE_RECORDS = make_landed_records(
    "order_updates",
    ["8,2024-01-01 00:00:00,o2,c1,approved,2023-04-01 00:00:00,,,,"],
    "tie",
)
DUPLICATE_ORDER_RECORDS = make_landed_records(
    "orders",
    [
        "o1,c1,created,,,,,",
        "o2,c1,created,,,,,",
        "o2,c1,created,,,,,",
        "o4,c1,new,,,,,",
    ],
    "c[1]",
)


class SimulatedCrash(BaseException):
    """Simulates process termination."""


class CrashBeforeRejectsDatabase(Database):
    def append(self, name, folders, metadata):
        if name.endswith("_rejected"):
            raise SimulatedCrash
        super().append(name, folders, metadata)


@pytest.mark.parametrize(
    "drops",
    [
        [UPDATE_RECORDS, TIED_UPDATE_RECORDS, DUPLICATE_ORDER_RECORDS],
        [DUPLICATE_ORDER_RECORDS + TIED_UPDATE_RECORDS, UPDATE_RECORDS],
    ],
    ids=["exports first", "last"],
)
def test_order_updates_apply_regardless_of_arrival_order(spark, tmp_path, lake, drops):
    for records in [INITIAL_RECORDS, *drops]:
        landing = open_landing_zone(spark, write_files(tmp_path / "landing", records))
        for table in ("order_updates", "orders"):
            append_new_files(landing, lake, table)
    expected_statuses = (
        [("o1", "canceled")] * 2
        + [("o2", "shipped")] * 2
        + [("o3", "created"), ("o4", "new")]
    )
    assert (
        collect_sorted_rows(lake.read("orders").select("order_id", "order_status"))
        == expected_statuses
    )
    assert collect_sorted_rows(
        rejected_records(lake, ["order_updates"]).select("bad_column")
    ) == [("exported_at",), ("update_id",)]


def test_run_loads_only_new_files_recovers_from_crash_and_rebuilds_only_stale_tables(
    spark, tmp_path, lake, warehouse
):
    landing = write_files(tmp_path / "landing", INITIAL_RECORDS)
    run_etl(spark, landing, lake, warehouse)
    (tmp_path / "landing" / "drop" / "shop_order_payments_dataset.csv").write_text(
        "changed\nbut not read again\n"
    )
    header = " Payment_Value ,order_id,note,payment_sequential,payment_type,payment_installments"
    texts = [header, "5.00,o1,x,2,voucher,1", "five,o1,x,3,voucher,1"]
    write_files(
        tmp_path / "landing",
        [
            ("later", "shop_order_payments_dataset.csv", *row)
            for row in enumerate(texts)
        ],
    )
    with pytest.raises(SimulatedCrash):
        run_incremental(
            spark, landing, CrashBeforeRejectsDatabase(spark, lake.root), warehouse
        )

    assert (
        main(
            [
                "run",
                "--incremental",
                "--landing",
                landing,
                "--lake",
                lake.root,
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(lake.read("paid_orders").select("payment_value")) == [
        (5,),
        (63,),
    ]
    assert collect_sorted_rows(
        rejected_records(lake).select("drop_folder", "record_no")
    ) == [("later", 2)]
    assert collect_sorted_rows(
        loaded_files(lake, "order_payments").select("drop_folder")
    ) == [("drop",), ("later",)]
    assert [
        entry.reused
        for entry in run_incremental(spark, landing, lake, warehouse).written
    ] == [True] * 16

    write_files(
        tmp_path / "landing",
        make_landed_records("order_reviews", ["r3,o1,99,,,,"], "bad"),
    )
    blocked_run = run_incremental(spark, landing, lake, warehouse)
    assert (
        blocked_run.stopped_by.startswith("failed checks")
        and warehouse.read("order_reviews").count() == 2
    )
    updated_tables = {entry[:2] for entry in blocked_run.written if not entry.reused}
    assert updated_tables == {
        ("lake", table)
        for table in ("order_reviews", "sellers_performance", "customer_experience")
    }
    for table, plan in ANALYTICAL_TABLES.items():
        assert collect_sorted_rows(lake.read(table)) == collect_sorted_rows(
            plan(Market.of_lake(lake))
        )


def test_run_in_catalog_builds_from_registered_tables(spark, tmp_path, lake):
    source_db = f"shop_{uuid.uuid4().hex}"
    run_args = ["run-in-catalog", "--source", source_db, "--target", f"{source_db}_out"]
    assert main(run_args) == 1
    load_tables(
        open_landing_zone(spark, write_files(tmp_path / "landing", INITIAL_RECORDS)),
        lake,
    )
    assert (
        main(
            [
                "register",
                "--source",
                lake.root,
                "--database",
                source_db,
                "--tables",
                *LANDED_TABLES,
            ]
        )
        == 0
    )
    assert main(run_args) == 0
    assert collect_sorted_rows(
        spark.newSession().sql(f"SELECT ltv FROM {source_db}_out.customer_experience")
    ) == [(120,)]


def test_catalog_write_replaces_table_or_view_and_preserves_it_on_failure(spark):
    db_name = f"shop_{uuid.uuid4().hex}"
    catalog = Catalog(spark, db_name).create()
    spark.range(9).write.saveAsTable(f"{db_name}.managed")
    spark.sql(f"CREATE VIEW {db_name}.viewed AS SELECT 1 AS id")
    for table in ("managed", "viewed"):
        for df in (
            spark.range(2),
            spark.range(3),
            create_local_df(spark, [("x",)], "other string"),
        ):
            catalog.write(table, df)
            assert collect_sorted_rows(
                spark.newSession().table(f"{db_name}.{table}")
            ) == collect_sorted_rows(df)
    with pytest.raises(Exception, match="lost"):
        catalog.write(
            "managed",
            spark.range(1).select(raise_error("lost").cast("string").alias("other")),
        )
    assert collect_sorted_rows(catalog.read("managed")) == [("x",)]
