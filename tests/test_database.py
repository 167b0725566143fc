"""Tests that table writes are atomic and never delete existing data."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from marketlake.operators.frames import create_local_df
from marketlake.quality.readiness import table_is_ready, table_readiness
from marketlake.sources.database import Database, TableNotFoundError
from tests.compare import collect_sorted_rows


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_overwrite_is_visible_only_to_new_readers(spark, lake):
    original_df = lake.write("numbers", spark.range(3))
    lake.write("numbers", original_df.select((col("id") + 10).alias("id")))
    assert collect_sorted_rows(Database(spark, lake.root).read("numbers")) == [
        (10,),
        (11,),
        (12,),
    ]
    assert collect_sorted_rows(original_df) == [(0,), (1,), (2,)]
    assert len(lake.superseded_snapshots()) == 1


def test_failed_write_preserves_previous_version(spark, lake):
    lake.write("numbers", spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).select(
        when(col("id") < 90, col("id")).otherwise(raise_error("lost"))
    )
    for table in ("numbers", "others"):
        with pytest.raises(Exception, match="lost"):
            lake.write(table, failing_df.toDF("id"))
    assert lake.read("numbers").count() == 3
    assert lake.tables() == ["numbers"]
    with pytest.raises(TableNotFoundError):
        lake.read("others")


def test_empty_table_preserves_schema(spark, lake):
    empty_df = create_local_df(spark, [], "price decimal(12,2), month string")
    assert lake.write("flat", empty_df).dtypes == empty_df.dtypes
    assert lake.write("split", empty_df, partition_by="month").dtypes == empty_df.dtypes
    assert lake.read("split").count() == 0


def test_replace_partitions_keeps_untouched_and_drops_empty_partitions(spark, lake):
    def make_monthly_df(*rows):
        return create_local_df(spark, rows, "n int, month string")

    lake.write(
        "t",
        make_monthly_df((1, "007"), (2, "a b/c=d"), (3, "gone")),
        partition_by="month",
    )
    untouched_folders = [
        folder for folder in lake.folders("t") if folder.endswith("007")
    ]
    lake.replace_partitions(
        "t", make_monthly_df((4, "a b/c=d"), (5, "new")), {"a b/c=d", "gone", "new"}
    )
    assert collect_sorted_rows(lake.read("t")) == [
        (1, "007"),
        (4, "a b/c=d"),
        (5, "new"),
    ]
    assert set(untouched_folders) < set(lake.folders("t"))
    with pytest.raises(ValueError, match="outside"):
        lake.replace_partitions("t", make_monthly_df((6, "007")), {"new"})


def test_snapshot_is_superseded_only_when_no_table_references_it(spark, lake):
    def make_monthly_df(*months):
        return create_local_df(
            spark, [(1, month) for month in months], "n int, month string"
        )

    lake.write("t", make_monthly_df("a", "b"), partition_by="month")
    lake.commit("borrower", lake.read("t").drop("month").schema, lake.folders("t")[:1])
    for month in ("a", "b"):
        lake.replace_partitions("t", make_monthly_df(month), {month})
        assert lake.superseded_snapshots() == []
    lake.write("borrower", spark.range(1))
    [snapshot] = lake.superseded_snapshots()
    assert not any(
        to_local_path(snapshot).name in path
        for table in lake.tables()
        for path in lake.read(table).inputFiles()
    )


def test_rejects_path_traversal_in_table_name(lake):
    with pytest.raises(ValueError):
        lake.path("../elsewhere")


def test_tables_can_be_queried_in_sql(spark, lake):
    lake.write("numbers", spark.range(4))
    lake.create_views("lake_")
    assert spark.sql("SELECT sum(id) FROM lake_numbers").first()[0] == 6


def test_registered_table_reflects_appends_merges_and_overwrites_from_any_job(
    spark, lake
):
    def make_monthly_df(*rows):
        return create_local_df(spark, rows, "n int, month string")

    def query_registered_table() -> list[tuple]:
        return collect_sorted_rows(spark.newSession().sql("SELECT * FROM following.t"))

    lake.write("t", make_monthly_df((1, "a")))
    lake.register("following")
    other_writer = Database(spark, lake.root)
    other_writer.append("t", other_writer.stage("t", make_monthly_df((2, "b"))), {})
    assert query_registered_table() == [(1, "a"), (2, "b")]
    other_writer.write(
        "t", make_monthly_df((3, "007"), (4, "it's")), partition_by="month"
    )
    other_writer.replace_partitions("t", make_monthly_df((5, "007")), {"007"})
    assert query_registered_table() == [(4, "it's"), (5, "007")]
    other_writer.write("t", make_monthly_df(), partition_by="month")
    assert query_registered_table() == []


def test_version_number_tracks_latest_commit(spark, lake):
    for version in range(20):
        assert lake.version_number("t") == version
        lake.commit("t", spark.range(0).schema, [])


def test_table_is_ready_only_if_readable_and_non_empty(spark, lake):
    lake.write("nulls", create_local_df(spark, [(None,)], "id int"))
    lake.write("no_rows", spark.range(0))
    lake.write("damaged", spark.range(5))
    for part_file in to_local_path(lake.path("damaged")).rglob("*.parquet"):
        part_file.write_bytes(b"made-up bytes that are not Parquet")
    assert collect_sorted_rows(
        table_readiness(lake, ["nulls", "no_rows", "damaged", "absent"])
    ) == [
        ("absent", False, False),
        ("damaged", True, False),
        ("no_rows", True, False),
        ("nulls", True, True),
    ]
    assert not table_is_ready(lake, "not a name")
    assert lake.tables() == ["damaged", "no_rows", "nulls"]
