"""Streaming ingestion of order item files into the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlake.jobs.load import rejects_table_name, stage_parsed
from marketlake.sources.csv_records import REJECTED_SCHEMA, parse_records
from marketlake.sources.database import Database
from marketlake.sources.landing import LandingZone, is_data_record
from marketlake.sources.schemas import CSV_RECORDS, ORDER_ITEMS
from marketlake.streaming.feed import (
    Pace,
    commit_batch,
    create_if_missing,
    rate_limited_reader,
    start,
)

LANDED_ITEMS = "order_items_landed"

_SCHEMA = StructType([CSV_RECORDS["drop_folder"], *ORDER_ITEMS.fields])


def start_item_files_stream(
    landing: LandingZone, lake: Database, config: Pace = Pace()
) -> StreamingQuery:
    """Append valid incoming item records to `LANDED_ITEMS` and invalid ones to its rejects table."""
    create_if_missing(lake, rejects_table_name(LANDED_ITEMS), REJECTED_SCHEMA)
    create_if_missing(lake, LANDED_ITEMS, _SCHEMA)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = landing.to_records(batch_df).filter(is_data_record())
        accepted_folders, rejected_folders = stage_parsed(
            lake, LANDED_ITEMS, parse_records(records, ORDER_ITEMS)
        )
        commit_batch(
            lake, rejects_table_name(LANDED_ITEMS), rejected_folders, batch_id, config
        )
        commit_batch(lake, LANDED_ITEMS, accepted_folders, batch_id, config)

    stream_df = landing.scan(
        rate_limited_reader(lake.spark, config), landing.file_name("order_items")
    )
    return start(stream_df, lake, LANDED_ITEMS, append_batch, config)
