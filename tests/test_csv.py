"""Tests for reading and writing CSV. All records are synthetic, and many are deliberately malformed."""

import csv
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from marketlake.jobs.export import export_csv, read_export
from marketlake.jobs.load import load_tables, rejected_records
from marketlake.operators.frames import create_local_df
from marketlake.plans.products import clean_products
from marketlake.sources import csv_files
from marketlake.sources.csv_records import parse_records
from marketlake.sources.landing import open_landing_zone
from marketlake.sources.schemas import (
    CSV_RECORDS,
    INT,
    MONEY,
    PRODUCT_MEASURES,
    PRODUCTS,
    SELLERS,
    TEXT,
    TIME,
    make_schema,
)
from tests.compare import collect_sorted_rows
from tests.conftest import settings
from tests.markets import (
    parse_timestamp,
    make_edge_case_market,
    to_csv_record,
    make_landed_records,
    write_files,
)

TYPED_SCHEMA = make_schema(name=TEXT, count=INT, price=MONEY, time=TIME)
TEXT_SCHEMA = make_schema(a=TEXT, b=TEXT, c=TEXT)
EDGE_CASE_STRINGS = [
    "a",
    " ",
    '"',
    ",",
    "\r",
    "\n",
    "\r\n",
    "\\",
    "\t",
    "#",
    "\0",
    "é",
    "😀",
    "\ufeff",
    "'",
    "NA",
    "null",
]


def parse_csv_rows(spark, schema, texts: list[str]) -> list[tuple]:
    records_df = create_local_df(
        spark,
        [("d", "f", i, text) for i, text in enumerate(texts)],
        CSV_RECORDS.toDDL(),
    )
    rows = collect_sorted_rows(
        parse_records(records_df, schema).select(
            "record_no", "reason", "bad_column", *schema.names
        )
    )
    return [row[1:] for row in sorted(rows, key=lambda row: row[0])]


def edge_case_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        tuple(
            "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(5)))
            for _ in range(3)
        )
        for _ in range(count)
    ]


def test_parsing_casts_values_and_preserves_strings(spark):
    texts = [
        "NA,-007,129.9,2023-03-12 02:30:00",
        ',"","",',
        '" a ""b"", c\r\n","1","-0.05","2024-02-29 23:59:59"',
    ]
    assert parse_csv_rows(spark, TYPED_SCHEMA, texts) == [
        (
            None,
            None,
            "NA",
            -7,
            Decimal("129.90"),
            parse_timestamp("2023-03-12 02:30:00"),
        ),
        (None, None, "", None, None, None),
        (
            None,
            None,
            ' a "b", c\r\n',
            1,
            Decimal("-0.05"),
            parse_timestamp("2024-02-29 23:59:59"),
        ),
    ]


def test_rejected_record_reports_first_matching_reason(spark):
    cases = {
        'a"b,1,1,': ("quoting", None),
        '"a"b,1,1,': ("quoting", None),
        '"a,1,1,': ("quoting", None),
        ' "a",x': ("quoting", None),
        "a\nb,1,1,": ("quoting", None),
        "a,1,1,\r": ("quoting", None),
        "": ("field_count", None),
        "a,x,1": ("field_count", None),
        "a,1,1,,": ("field_count", None),
        "a,+1,x,": ("value", "count"),
        "a, 1,1,": ("value", "count"),
        "a,1234567890,1,": ("value", "count"),
        'a,"1\n",1,': ("value", "count"),
        "a,١,1,": ("value", "count"),
        "a,1,1.234,": ("value", "price"),
        "a,1,.5,": ("value", "price"),
        "a,1,1e3,": ("value", "price"),
        "a,1,12345678901,": ("value", "price"),
        "a,1,1,2023-02-29 00:00:00": ("value", "time"),
        "a,1,1,2023-01-01 24:00:00": ("value", "time"),
        "a,1,1,2023-01-01": ("value", "time"),
        "a,1,1,2023-01-01T00:00:00": ("value", "time"),
    }
    assert (
        dict(
            zip(
                cases,
                (row[:2] for row in parse_csv_rows(spark, TYPED_SCHEMA, list(cases))),
            )
        )
        == cases
    )


def test_parsing_round_trips_arbitrary_strings(spark):
    rows = [
        ("\ufeffid", "", ""),
        ('"' * 200_000, "x," * 200_000, ""),
        *edge_case_rows(3000),
    ]
    texts = [to_csv_record(row, quote_all=i % 3 == 1) for i, row in enumerate(rows)]
    assert parse_csv_rows(spark, TEXT_SCHEMA, texts) == [
        (None, None, *row) for row in rows
    ]


def test_product_measures_cast_to_numeric_or_default_to_zero(spark):
    cases = {
        "3": 3,
        " 4 ": 4,
        "-7.25": -7.25,
        "1e3": 1000,
        "+INF": float("inf"),
        "-infinity": float("-inf"),
    }
    cases |= dict.fromkeys(
        [None, "", "NA", "nan", "12,5", "1d", "0x1A", "350g", "4\n", ".", "e5"], 0
    )
    products_df = create_local_df(
        spark, [(value, "", *[value] * 7) for value in cases], PRODUCTS.toDDL()
    )
    cleaned_df = clean_products(clean_products(products_df))
    assert (
        dict(collect_sorted_rows(cleaned_df.select("product_id", PRODUCT_MEASURES[-1])))
        == cases
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_record_boundaries_are_preserved_across_splits(
    spark, tmp_path, split_groups, line_end
):
    """Tiny input splits put many boundaries inside quoted values. Unescaped quotes must not corrupt later records."""
    texts = [
        to_csv_record(("id", *row), quote_all=i % 4 == 0)
        for i, row in enumerate(edge_case_rows(400))
    ]
    texts[50:50] = ['5" disk,x', '"a"b,"c\nd"', ""]
    records = make_landed_records("sellers", texts, "a b/c+d%20") + make_landed_records(
        "customers", [f"{n},x" for n in range(500)], "plain"
    )
    landing = open_landing_zone(spark, write_files(tmp_path, records, line_end))
    with settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "20",
            "spark.sql.files.openCostInBytes": "10",
        },
    ):
        [(_,), (second_split,)] = (
            landing.scan(spark.read).select("split").distinct().orderBy("split").take(2)
        )
        assert second_split <= 700
        assert sorted(collect_sorted_rows(landing.records())) == sorted(records)
    assert collect_sorted_rows(landing.file_places()) == sorted(
        {record[:2] for record in records}
    )


@pytest.mark.parametrize(
    "value",
    ["plain", "\n".join(["a line, without quotes"] * 300)],
    ids=["plain", "wrapped"],
)
def test_records_are_numbered_when_splits_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, value
):
    """The multiline value spans entire splits, which contain nothing to indicate they are inside a quoted field."""
    monkeypatch.setattr(csv_files, "BROADCAST_SPLITS", 0)
    records = make_landed_records(
        "sellers", [to_csv_record((n, value if n == 300 else "x")) for n in range(900)]
    )
    small_split_conf = {
        "spark.sql.files.minPartitionNum": "12",
        "spark.sql.files.openCostInBytes": "10",
    }
    with settings(
        spark, {**small_split_conf, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert (
            sorted(
                collect_sorted_rows(
                    open_landing_zone(spark, write_files(tmp_path, records)).records()
                )
            )
            == records
        )


def test_load_scans_only_matching_files(spark, tmp_path):
    records = make_landed_records(
        "sellers", ["s,1,x,y"], name="[a]*sellers_dataset.csv"
    )
    other_records = make_landed_records(
        "sellers", ["t,1,x,y"], name="a_sellers_dataset.csv"
    ) + make_landed_records("orders", ["x"])
    landing = open_landing_zone(
        spark, write_files(tmp_path, records + other_records), prefix="[a]*"
    )
    assert len(landing.scan(spark.read, landing.file_name("sellers")).inputFiles()) == 1
    assert collect_sorted_rows(landing.records("sellers")) == records
    assert landing.records("customers").isEmpty()


@pytest.mark.parametrize("good_lines", [1_000, 100_000, 250_000])
def test_unclosed_quote_rejects_only_its_own_line(spark, tmp_path, lake, good_lines):
    texts = [
        ",".join(SELLERS.names),
        's,1,"x\ny",z',
        's,"open,x,y',
        *["s,1,x,y"] * good_lines,
        'a","b',
        "s,1,x,y",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "shop_sellers_dataset.csv").write_text("\n".join(texts))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300k"}):
        load_tables(open_landing_zone(spark, tmp_path / "in"), lake, ["sellers"])
    assert lake.read("sellers").count() == good_lines + 2
    rejects = collect_sorted_rows(
        rejected_records(lake, ["sellers"]).select("record_no", "reason", "record_text")
    )
    assert sorted(rejects) == [
        (2, "quoting", texts[2]),
        (good_lines + 3, "quoting", texts[-2]),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_unclosed_quote_does_not_merge_lines_up_to_next_quoted_field(
    spark, tmp_path, lake, line_end
):
    unclosed = 's,"open,x,y'
    quoted = 's,1,"x, y",z'
    multiline = 's,1,x,"y\nz"'
    texts = [
        multiline,
        unclosed,
        *["s,1,x,y"] * 3000,
        quoted,
        multiline,
        unclosed,
        quoted,
        *["s,1,x,y"] * 3000,
        multiline,
    ]
    landing = open_landing_zone(
        spark,
        write_files(tmp_path / "in", make_landed_records("sellers", texts), line_end),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert sorted(collect_sorted_rows(landing.records())) == make_landed_records(
            "sellers", texts
        )
        load_tables(landing, lake, ["sellers"])
    assert lake.read("sellers").count() == len(texts) - 2
    rejects = collect_sorted_rows(
        rejected_records(lake, ["sellers"]).select("record_no", "reason")
    )
    assert sorted(rejects) == [(2, "quoting"), (3005, "quoting")]


@pytest.mark.parametrize("by_name", [False, True])
def test_loads_long_record_and_rejects_record_with_too_many_fields(
    spark, tmp_path, lake, by_name
):
    city = "a line\n" * 150_000
    records = make_landed_records(
        "sellers", [to_csv_record(("s", "1", city, "AA")), "x," * 21_000]
    )
    load_tables(
        open_landing_zone(spark, write_files(tmp_path / "in", records)),
        lake,
        ["sellers"],
        by_name=by_name,
    )
    assert collect_sorted_rows(lake.read("sellers")) == [("s", "1", city, "AA")]
    assert collect_sorted_rows(
        rejected_records(lake, ["sellers"]).select("record_no", "reason")
    ) == [(2, "field_count")]


def test_files_without_multiline_records_are_not_copied_to_scratch(spark, tmp_path):
    records_df = open_landing_zone(
        spark, write_files(tmp_path, make_landed_records("sellers", ['s,1,"x",y'] * 50))
    ).records()
    scratch_files = [
        path for path in records_df.inputFiles() if path.endswith(".parquet")
    ]
    assert spark.read.parquet(*scratch_files).count() == 1 and records_df.count() == 51


def test_load_by_name_maps_reordered_columns(spark, tmp_path, lake):
    texts = [
        "seller_id, SELLER_STATE ,seller_city,note,seller_zip_code_prefix,seller_city",
        "s,AA,town,x,007,other",
    ]
    records = [
        ("drop", "shop_sellers_dataset.csv", *record) for record in enumerate(texts)
    ]
    load_tables(
        open_landing_zone(spark, write_files(tmp_path / "in", records)),
        lake,
        ["sellers"],
        by_name=True,
    )
    assert collect_sorted_rows(lake.read("sellers")) == [("s", "007", "town", "AA")]


def test_load_is_idempotent_and_row_counts_reconcile(spark, awkward, lake):
    landing = open_landing_zone(spark, f"{awkward}/csv_records.parquet")
    for _ in range(2):
        load_tables(landing, lake, ["products", "order_items"])
        for table in ("products", "order_items"):
            loaded_count = lake.read(table).count()
            rejected_count = rejected_records(lake, [table]).count()
            assert (
                rejected_count > 0
                and loaded_count + rejected_count == landing.data_records(table).count()
            )
    profile = lake.notes("products")["arrived_as"]
    assert profile["product_weight_g"] == {
        "type": "string",
        "non_null": lake.read("products").count(),
    }


@pytest.mark.parametrize("blank_as_null, blank", [(False, ""), (True, None)])
def test_blank_as_null_is_opt_in_and_skips_id_columns(
    spark, tmp_path, lake, blank_as_null, blank
):
    landing = open_landing_zone(
        spark,
        write_files(
            tmp_path / "in", make_landed_records("sellers", [',01037,"",NA', "s,, ,AA"])
        ),
    )
    load_tables(landing, lake, ["sellers"], blank_as_null)
    assert collect_sorted_rows(lake.read("sellers")) == [
        ("", "01037", blank, "NA"),
        ("s", blank, " ", "AA"),
    ]


def test_unexpected_header_logs_warning(spark, tmp_path, lake, caplog):
    reordered_header = [
        (
            "late",
            "shop_sellers_dataset.csv",
            0,
            "seller_id,seller_zip_code_prefix,seller_state,seller_city",
        )
    ]
    landing = open_landing_zone(
        spark,
        write_files(
            tmp_path / "in",
            make_landed_records("sellers", ["s,1,x,y"]) + reordered_header,
        ),
    )
    load_tables(landing, lake, ["sellers"])
    assert "1 file(s) of sellers have an unexpected header" in caplog.text
    assert (
        lake.notes("sellers")["arrived_as"]["seller_id"]["non_null"]
        == lake.read("sellers").count()
        == 1
    )


def test_csv_files_and_records_table_load_identically(
    spark, awkward, tmp_path, lake, warehouse
):
    records = make_edge_case_market(seed=1)["csv_records"]
    renamed_records = [
        (folder, name.replace("shop_", "store_"), *rest)
        for folder, name, *rest in records
    ]
    load_tables(
        open_landing_zone(
            spark, write_files(tmp_path / "in", renamed_records), prefix="store_"
        ),
        lake,
    )
    load_tables(open_landing_zone(spark, f"{awkward}/csv_records.parquet"), warehouse)
    for table in ("order_reviews", "customers", "products", "orders"):
        assert collect_sorted_rows(lake.read(table)) == collect_sorted_rows(
            warehouse.read(table)
        )
    assert rejected_records(lake).count() == rejected_records(warehouse).count()


def test_export_round_trips_through_spark_and_python_csv(spark, tmp_path):
    rows = [("id", *row[1:]) for row in edge_case_rows(2000)]
    df = create_local_df(spark, rows, TEXT_SCHEMA.toDDL()).repartition(3)
    export_dir = tmp_path / "export"
    export_csv(df.withColumn("a", lit("earlier")), str(export_dir))
    export_csv(df, str(export_dir))
    assert sorted(
        collect_sorted_rows(read_export(spark, str(export_dir), TEXT_SCHEMA))
    ) == sorted(rows)
    with pytest.raises(FileExistsError):
        export_csv(df, str(tmp_path))

    exported_rows = []
    for part_file in export_dir.rglob("*.csv"):
        with open(part_file, encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        assert header == TEXT_SCHEMA.names
        exported_rows += map(tuple, data_rows)
    assert sorted(exported_rows) == sorted(rows)
