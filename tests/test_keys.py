"""Tests that the duplicate key report groups only candidate duplicates."""

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from marketlake.plans.by_order import gathered
from marketlake.quality import keys
from tests.compare import collect_sorted_rows
from tests.markets import write_extract

PAYMENTS = [(f"o{i}", 1, "voucher", 1, None) for i in range(200)]
DUPLICATE_PAYMENTS = [PAYMENTS[0], ("o1", 1, None, 1, None), ("o1", 1, "", 1, None)]
EXPECTED_REPORT = [
    ("order_payments", "o0", "1", 2, 1, False),
    ("order_payments", "o1", "1", 3, 3, True),
]


def test_unique_keys_are_filtered_out_before_grouping(spark, tmp_path, monkeypatch):
    grouped_row_counts = {}

    def record_row_count(market, df, table):
        grouped_row_counts[table] = df.count()
        return gathered(market, df, table)

    monkeypatch.setattr(keys, "gathered", record_row_count)
    location = write_extract(tmp_path, order_payments=PAYMENTS + DUPLICATE_PAYMENTS)
    assert (
        collect_sorted_rows(keys.repeated_key_report(spark, location))
        == EXPECTED_REPORT
    )
    assert grouped_row_counts["order_payments"] == 5


def test_hash_collisions_are_not_reported_as_duplicates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda order_id, line_key: length(order_id))
    location = write_extract(tmp_path, order_payments=PAYMENTS + DUPLICATE_PAYMENTS)
    assert (
        collect_sorted_rows(keys.repeated_key_report(spark, location))
        == EXPECTED_REPORT
    )
