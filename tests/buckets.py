"""Helpers that force a small dataset onto the code path for large ones, which are bucketed by `order_id`."""

from contextlib import contextmanager

from marketlake.jobs.build import ANALYTICAL_TABLES
from marketlake.plans.order_buckets import BUCKETED_FROM_SETTING
from tests.conftest import settings

FORCE_BUCKETING_CONF = {
    BUCKETED_FROM_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "1",
}


def shuffles_by_order(df) -> bool:
    return (
        "hashpartitioning(order_id"
        in df._jdf.queryExecution().executedPlan().toString()
    )


@contextmanager
def building_from_buckets(spark, monkeypatch, builds: int):
    """Force bucketing and assert that the block plans `builds` analytical tables, none with an `order_id` shuffle."""
    shuffle_flags = []

    def with_shuffle_tracking(plan):
        def wrapper(market):
            df = plan(market)
            shuffle_flags.append(shuffles_by_order(df))
            return df

        return wrapper

    for table, plan in ANALYTICAL_TABLES.items():
        monkeypatch.setitem(ANALYTICAL_TABLES, table, with_shuffle_tracking(plan))
    with settings(spark, FORCE_BUCKETING_CONF):
        yield
    assert shuffle_flags == [False] * builds
