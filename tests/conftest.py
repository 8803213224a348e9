"""Shared Spark session and snapshot fixtures."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from billferry import Source, build_session
from billferry.sources.schema import SNAPSHOT_TABLES
from tests import odd_snapshot
from tests.support import make_frame


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        # Disabling the JVM's optimising JIT compiler halves the CPU time of the suite's thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "3",
        # A time zone far from UTC with daylight saving exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from a DDL schema string and rows."""
    return partial(make_frame, spark)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def snapshot(spark):
    """Build a source from a few rows per table. Omitted columns are null, and omitted tables are empty."""
    return lambda **tables: Source(
        spark,
        lambda name: make_frame(spark, SNAPSHOT_TABLES[name], *tables.get(name, ())),
    )


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set.")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    """Write a snapshot of edge-case values and return its path."""
    return odd_snapshot.write(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    """Write an empty snapshot and return its path."""
    return odd_snapshot.write(tmp_path_factory.mktemp("empty"), seed=1, subscribers=0)
