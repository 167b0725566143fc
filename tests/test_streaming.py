"""Test that streaming results match batch results with out-of-order input, restarts and replayed batches."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from marketlake.jobs.load import rejects_table_name
from marketlake.sources.database import Database
from marketlake.sources.landing import FileLandingZone, TableLandingZone
from marketlake.sources.market import read_market
from marketlake.sources.schemas import INT, ORDER_REVIEWS, TEXT, make_schema
from marketlake.streaming.feed import (
    Pace,
    commit_batch,
    read_parquet_stream,
    create_if_missing,
)
from marketlake.streaming.item_files import LANDED_ITEMS, start_item_files_stream
from marketlake.streaming.live_table import LiveTable
from marketlake.streaming.sellers import REVIEW_ALERTS, start_review_alerts_stream
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.conftest import settings
from tests.markets import (
    SCHEMAS,
    MINIMAL_MARKET_CSV,
    parse_timestamp,
    make_edge_case_market,
    make_landed_records,
    write_extract,
    write_files,
    write_table,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def play(tmp_path, lake):
    """Stream each table as four files, simulating a crash and restart after the first two.

    The crash occurs after the batch is written but before it is recorded in the checkpoint commit log.
    """

    def run_with_restart(target_table: str, start_stream, *source_tables: str) -> None:
        market = make_edge_case_market(seed=1)
        input_dirs = [tmp_path / table for table in source_tables]
        for table in source_tables:
            random.Random(0).shuffle(market[table])
        for parts in ([0, 1], [2, 3]):
            for table, input_dir in zip(source_tables, input_dirs):
                for part in parts:
                    write_table(
                        input_dir / f"{part}.parquet",
                        SCHEMAS[table],
                        market[table][part::4],
                    )
            start_stream(*map(str, input_dirs)).awaitTermination()
            if parts == [0, 1]:
                for commit_file in Path(
                    lake.path(target_table).removeprefix("file:"),
                    "_progress",
                    "commits",
                ).glob("*1*"):
                    commit_file.unlink()

    return run_with_restart


def test_many_batches_keep_folder_count_bounded_and_leave_no_scratch_dirs(
    spark, tmp_path, lake
):
    records = [
        record
        for delivery in range(50)
        for record in make_landed_records(
            "order_items", MINIMAL_MARKET_CSV["order_items"], f"drop {delivery}"
        )
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_dirs_before = set(checkpoint_dir.glob("scratch-*"))
    start_item_files_stream(
        FileLandingZone(spark, write_files(tmp_path / "in", records)),
        lake,
        ONE_FILE_PER_BATCH,
    ).awaitTermination()
    assert (
        lake.read(LANDED_ITEMS).distinct().count()
        == lake.read(LANDED_ITEMS).count()
        == 150
    )
    assert (
        len(lake.folders(LANDED_ITEMS)) <= 5
        and set(checkpoint_dir.glob("scratch-*")) == scratch_dirs_before
    )
    assert lake.files.count(f"{lake.path(LANDED_ITEMS)}/snapshot=*") <= 30


def test_stream_deletes_only_its_own_expired_snapshots(spark, lake):
    def append_batch(writer: Database, batch_id: int) -> list[str]:
        folders = writer.stage("numbers", spark.range(1, numPartitions=1))
        commit_batch(writer, "numbers", folders, batch_id, Pace(kept_versions=2))
        return folders

    previous_writer = Database(spark, lake.root)
    create_if_missing(previous_writer, "numbers", spark.range(0).schema)
    [previous_writer_folder] = append_batch(previous_writer, 0)
    lake.commit("sharing", spark.range(0).schema, append_batch(lake, 1))
    for batch_id in range(2, 8):
        previous_version_df = lake.read("numbers")
        append_batch(lake, batch_id)
        assert previous_version_df.count() == batch_id
    assert lake.superseded_snapshots() == [f"{lake.root}/{previous_writer_folder}"]
    assert (lake.read("numbers").count(), lake.read("sharing").count()) == (8, 1)


def test_item_records_are_loaded_exactly_once(spark, awkward, lake, play):
    play(
        LANDED_ITEMS,
        lambda input_dir: start_item_files_stream(
            TableLandingZone(spark, input_dir), lake, ONE_FILE_PER_BATCH
        ),
        "csv_records",
    )
    assert_matches_sql(lake.read(LANDED_ITEMS), awkward, "{{landed_order_items}}")
    expected_rejects_sql = "SELECT * EXCLUDE (table_name) FROM {{load_rejected_records}} WHERE table_name = 'order_items'"
    assert_matches_sql(
        lake.read(rejects_table_name(LANDED_ITEMS)), awkward, expected_rejects_sql
    )


def test_late_review_retracts_alert(spark, tmp_path, lake):
    item = {"order_id": "o", "order_item_id": 1, "seller_id": "s"}
    market = read_market(spark, write_extract(tmp_path / "extract", order_items=[item]))

    def ingest_and_count_alerts(file_stem: str, *scores: int) -> int:
        answered_at = parse_timestamp("2023-05-01 00:00:00")
        reviews = [
            (f"{file_stem}{n}", "o", score, None, None, None, answered_at)
            for n, score in enumerate(scores)
        ]
        write_table(tmp_path / "inbox" / f"{file_stem}.parquet", ORDER_REVIEWS, reviews)
        start_review_alerts_stream(
            str(tmp_path / "inbox"), market, lake
        ).awaitTermination()
        return lake.read(REVIEW_ALERTS.name).count()

    assert [
        ingest_and_count_alerts("a", 1, 2),
        ingest_and_count_alerts("b", 5, 5),
        ingest_and_count_alerts("c", 4),
    ] == [0, 4, 0]


def test_live_table_compacts_batches(spark, tmp_path, lake):
    schema = make_schema(key=TEXT, step=INT)
    for i in range(7):
        write_table(
            tmp_path / "inbox" / f"{i}.parquet",
            schema,
            [(None, 1), (f"k{i}", 1), ("k0", -1)],
        )
    table = LiveTable(
        "totals", ("key",), view="SELECT * FROM {merged} WHERE total >= 0", fold_every=2
    )
    steps_df = read_parquet_stream(
        spark, str(tmp_path / "inbox"), schema, ONE_FILE_PER_BATCH
    )
    totals_df = steps_df.groupBy("key").agg(F.sum("step").alias("total"))
    table.follow(totals_df, lake, ONE_FILE_PER_BATCH).awaitTermination()
    assert collect_sorted_rows(lake.read(table.name)) == [
        (None, 7),
        *((f"k{i}", 1) for i in range(1, 7)),
    ]
    assert len(lake.folders("totals")) <= 2


def test_replaying_compacted_batch_does_not_double_count(spark, lake, play):
    table = LiveTable("units", ("seller_id",), adds_up=True, fold_every=1)

    def start_stream(input_dir: str):
        items_df = read_parquet_stream(
            spark, input_dir, SCHEMAS["order_items"], ONE_FILE_PER_BATCH
        )
        return table.follow(
            items_df,
            lake,
            ONE_FILE_PER_BATCH,
            lambda batch_df: batch_df.groupBy("seller_id").count(),
        )

    play(table.name, start_stream, "order_items")
    assert dict(collect_sorted_rows(lake.read(table.name))) == Counter(
        item[3] for item in make_edge_case_market(seed=1)["order_items"]
    )
    assert len(lake.folders(table.name)) == 1


def test_commit_batch_rejects_stale_batch_id_after_checkpoint_loss(spark, lake):
    create_if_missing(lake, "numbers", spark.range(0).schema)
    for batch_id in (0, 1, 1):
        commit_batch(lake, "numbers", lake.stage("numbers", spark.range(3)), batch_id)
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        commit_batch(lake, "numbers", lake.stage("numbers", spark.range(3)), 0)
    assert lake.read("numbers").count() == 6
