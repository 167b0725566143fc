"""Tests for loading with schema inference. All records are synthetic."""

import io
import re

import pandas as pd

from marketlake.jobs.load import rejected_records
from marketlake.jobs.load_inferred import load_inferred, load_inferred_tables
from marketlake.sources.landing import open_extract_landing_zone, open_landing_zone
from tests.compare import assert_same_rows, collect_sorted_rows, query_rows
from tests.markets import write_files


def make_file_records(folder: str, file_name: str, *texts: str) -> list[tuple]:
    return [
        (folder, file_name, record_no, text) for record_no, text in enumerate(texts)
    ]


def test_infers_table_names_and_schemas_from_files(spark, tmp_path, lake):
    coupons = [
        "code,uses,worth,zip,note",
        "A,3,1.50,01037,7",
        '"B,1", -4 ,2,00007,',
        "NA,+5,-0.25,99999,NA",
    ]
    notes = ['reason,"a, b",,A  B,Reason', "x,12345678901234567890,1,2,y"]
    records = [
        *make_file_records("first", "shop_coupons_dataset.csv", *coupons[:3], "C,1"),
        *make_file_records(
            "second",
            "shop_coupons_dataset.csv",
            '\ufeff"code","uses","worth","zip","note"',
            coupons[3],
        ),
        *make_file_records(
            "third", "coupons_2024-01-31.csv", " USES ,code,worth,zip,note", "9,D,1,1,"
        ),
        *make_file_records("third", "coupons_20240201.csv", 'code,us"es', "E,1"),
        *make_file_records("first", "2024 notes.csv", *notes),
        *make_file_records("first", "shop_geolocation_dataset.csv", "lat", "1"),
    ]
    assert load_inferred(
        open_landing_zone(spark, write_files(tmp_path / "in", records)), lake
    ) == ["coupons", "t2024_notes"]

    expected_pdf = pd.read_csv(
        io.StringIO("\n".join([*coupons, "D,9,1,1,"])), na_filter=False
    )
    assert_same_rows(
        collect_sorted_rows(lake.read("coupons")),
        list(expected_pdf.itertuples(index=False)),
    )
    assert [data_type for _, data_type in lake.read("coupons").dtypes] == [
        "string",
        "bigint",
        "double",
        "bigint",
        "string",
    ]
    rejected_df = rejected_records(lake, ["coupons"]).select("reason", "record_text")
    assert collect_sorted_rows(rejected_df) == [
        ("field_count", "C,1"),
        ("header", "E,1"),
    ]
    expected_row = {
        "reason": "x",
        "a__b__2": "12345678901234567890",
        "__3": 1,
        "a__b__4": 2,
    }
    assert lake.read("t2024_notes").first().asDict() == expected_row


def test_file_filters_are_pushed_down_to_scan(spark, small, capsys):
    open_extract_landing_zone(spark, small).scan_files(
        [("a", "x.csv"), ("b", "y.csv")]
    ).explain("formatted")
    assert re.search(
        r"PushedFilters: \[In\(drop_folder.*In\(file_name", capsys.readouterr().out
    )


def test_loaded_types_match_type_inference_audit(spark, small):
    expected_sql = """
        SELECT table_name, column_name, cell_count,
            CASE inferred_type WHEN 'integer' THEN 'bigint' WHEN 'float' THEN 'double' ELSE 'string' END
        FROM {{csv_type_inference}}
    """
    profile_df = load_inferred_tables(spark, small).select(
        "table_name", "column_name", "non_null_count", "data_type"
    )
    assert_same_rows(collect_sorted_rows(profile_df), query_rows(small, expected_sql))


def test_empty_input_creates_no_tables(spark, empty):
    assert load_inferred_tables(spark, empty).isEmpty()
