"""Tests for the validation checks that must pass before tables are published."""

from dataclasses import replace

import pytest
from marketlake.operators.frames import create_local_df
from marketlake.quality.checks import validate_scorecard
from tests.markets import parse_timestamp


def store_scorecard(lake, *rows):
    lake.write(
        "sellers_performance",
        create_local_df(lake.spark, rows, "seller_id string, avg_review_score double"),
    )


@pytest.mark.parametrize(
    "rows, failing",
    [
        ([("a", 0.0), ("b", 5.0), ("c", None)], []),
        ([(None, 3.0)], ["seller_id_not_null"]),
        ([("a", 5.01), ("b", 1.0)], ["score_max_in_range"]),
        ([("a", -0.01), ("b", 1.0)], ["score_min_in_range"]),
        ([("a", None)], ["score_max_in_range", "score_min_in_range"]),
    ],
)
def test_each_failed_check_raises_an_alert(lake, rows, failing):
    store_scorecard(lake, *rows)
    alerts = []
    assert len(validate_scorecard(lake, alerts.append)) == 3
    assert [alert.check_name for alert in alerts] == failing
