"""Tests that jobs and reports with exact results match their reference SQL definitions."""

import pytest

from marketlake.definitions import load_query
from marketlake.jobs import build, history, load
from marketlake.operators import reach
from marketlake.quality import keys, orders
from marketlake.reports import (
    customers,
    delivery,
    payouts,
    reputation,
    reviews,
    sales,
    sellers,
)
from tests.compare import assert_matches_sql

# These jobs switch to a skew-handling path when an order or another grouping key is a hot key.
ADAPTIVE_JOBS = [
    build.build_paid_orders,
    build.build_paid_orders_strict,
    build.build_sellers_performance,
    sales.sales_cube,
    history.order_status_history,
    orders.price_outliers,
    sellers.seller_revenue_classes,
    sellers.seller_dispatch_delays,
    reputation.seller_score_at_purchase,
    payouts.payment_allocation,
    customers.customer_rfm_scores,
    customers.repeat_purchase_gaps,
    delivery.zip_centroids,
]


def name_of(job) -> str:
    return job.__name__.removeprefix("build_")


@pytest.mark.parametrize("job", ADAPTIVE_JOBS, ids=name_of)
def test_matches_sql_when_skewed_groups_are_split(spark, awkward, split_groups, job):
    assert_matches_sql(job(spark, awkward), awkward, load_query(name_of(job)))


@pytest.mark.parametrize(
    "job",
    [
        build.build_sellers_performance,
        build.build_sellers_performance_exact,
        reputation.seller_score_at_purchase,
    ],
    ids=name_of,
)
def test_matches_sql_when_orders_exceed_fanout_threshold(
    spark, awkward, monkeypatch, job
):
    monkeypatch.setattr(reach, "CROWD", 2)
    assert_matches_sql(job(spark, awkward), awkward, load_query(name_of(job)))
