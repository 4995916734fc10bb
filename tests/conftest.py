"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from curbrate.session import build_session, session_settings
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import LARGE_DATA_SETTINGS, write_tables
from tests.sites import JobHarness


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a zone with daylight saving time to catch results that depend on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample and edge-case input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def site(spark, tmp_path):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
    }
    with session_settings(spark, settings):
        yield JobHarness(spark, tmp_path)
