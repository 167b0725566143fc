"""Test each pipeline stage through the CLI."""

import pytest

from marketlake.cli import main
from marketlake.sources.schemas import LOADABLE_TABLES
from marketlake.streaming.item_files import LANDED_ITEMS
from marketlake.streaming.orders import ORDER_STATUS
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.markets import (
    SCHEMAS,
    MINIMAL_MARKET_CSV,
    make_edge_case_market,
    make_landed_records,
    write_files,
    write_table,
)


def test_pipeline_stages_run_individually(spark, tmp_path, lake, warehouse, capsys):
    records = [
        record
        for table, csv_rows in MINIMAL_MARKET_CSV.items()
        for record in make_landed_records(table, csv_rows)
    ]
    for folder in ("drop", "again"):
        records += make_landed_records(
            "category_translation",
            ["beds,furniture"],
            folder,
            "product_category_name_translation.csv",
        )
    records += make_landed_records(
        "order_updates", ["12345678901,2024-01-01 00:00:00,o1,c1,canceled,,,,,"]
    )
    landing_args = ["--landing", write_files(tmp_path / "landing", records)]
    lake_args = ["--lake", lake.root]
    warehouse_args = ["--warehouse", warehouse.root]

    assert main(["load", *landing_args, *lake_args, "--tables", *LOADABLE_TABLES]) == 0
    assert main(["build", *lake_args]) == 0
    assert main(["validate", *lake_args]) == 0
    assert main(["reconcile", *lake_args, *warehouse_args]) == 1
    assert main(["publish", *lake_args, *warehouse_args, "--register-as", "shop"]) == 0
    assert main(["reconcile", *lake_args, *warehouse_args]) == 0
    assert spark.table("shop.order_items_detailed").count() == 3

    assert (
        main(["report", "sales_cube", "--source", lake.root, "--store", warehouse.root])
        == 0
    )
    by_category_df = warehouse.read("sales_cube").filter(
        "by_category AND NOT by_year AND NOT by_state"
    )
    assert dict(collect_sorted_rows(by_category_df.select("category", "revenue"))) == {
        "furniture": 10,
        "toys": 20,
        None: 30,
    }
    assert main(["tables", "--source", warehouse.root]) == 0
    assert "sales_cube" in capsys.readouterr().out

    assert (
        main(
            [
                "job",
                "sellers_performance_refresh",
                "--source",
                lake.root,
                "--target",
                lake.root,
            ]
        )
        == 0
    )
    assert lake.read("sellers_performance").first().canceled_orders == 1


def test_stores_reports_and_runs_jobs(spark, awkward, lake, capsys):
    assert (
        main(["report", "order_funnel", "--source", awkward, "--store", lake.root]) == 0
    )
    assert (
        main(["job", "orders_upsert", "--source", awkward, "--target", lake.root]) == 0
    )
    assert (
        main(["inspect", "ready", "--landing", f"{awkward}/csv_records.parquet"]) == 0
    )
    assert lake.tables() == ["order_funnel", "orders"]
    assert "missing_tables" in capsys.readouterr().out


def test_set_option_overrides_parameter_and_rejects_unknown_names(spark, awkward, lake):
    command = [
        "report",
        "review_terms",
        "--source",
        awkward,
        "--store",
        lake.root,
        "--set",
    ]
    assert main([*command, "top=1"]) == 0
    assert collect_sorted_rows(
        lake.read("review_terms").select("place").distinct()
    ) == [(1,)]
    with pytest.raises(SystemExit, match="it has: top, min_length"):
        main([*command, "width=3"])


def test_streams_process_available_data_and_terminate(spark, awkward, tmp_path, lake):
    updates = make_edge_case_market(seed=1)["order_updates"]
    write_table(
        tmp_path / "inbox" / "order_updates" / "all.parquet",
        SCHEMAS["order_updates"],
        updates,
    )
    assert (
        main(
            [
                "follow",
                ORDER_STATUS.name,
                "--inbox",
                str(tmp_path / "inbox"),
                "--lake",
                lake.root,
            ]
        )
        == 0
    )
    assert_matches_sql(lake.read(ORDER_STATUS.name), awkward, "{{order_status_live}}")

    for drop_folder in ("monday", "tuesday"):
        records = make_landed_records(
            "order_items", MINIMAL_MARKET_CSV["order_items"], drop_folder
        ) + make_landed_records("sellers", MINIMAL_MARKET_CSV["sellers"], drop_folder)
        assert (
            main(
                [
                    "follow-files",
                    "--landing",
                    write_files(tmp_path / "landing", records),
                    "--lake",
                    lake.root,
                ]
            )
            == 0
        )
    assert collect_sorted_rows(
        lake.read(LANDED_ITEMS).groupBy("drop_folder").count()
    ) == [("monday", 3), ("tuesday", 3)]
