"""Shared fixtures for the Spark session and the test extracts."""

import os
from contextlib import contextmanager

import pytest

from marketlake.session import build_session
from marketlake.sources.database import Database
from tests.markets import make_edge_case_market, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_market(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def extracts(small, awkward, empty) -> list[str]:
    return [small, awkward, empty]


@pytest.fixture
def lake(spark, tmp_path) -> Database:
    return Database(spark, tmp_path / "lake").create()


@pytest.fixture
def warehouse(spark, tmp_path) -> Database:
    return Database(spark, tmp_path / "warehouse")


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def split_groups(spark):
    """Force skew handling on small data: use many range partitions and allow groups of any size to be split."""
    with settings(
        spark,
        {
            "spark.marketlake.smallGroupRows": "1",
            "spark.sql.shuffle.partitions": "23",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield
