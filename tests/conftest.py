"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tastegrid.settings import configured
from tests.support.data import DataFolder, write_empty_tables, write_edge_case_tables
from tests.support.session import LARGE_DATA_CONF

pytest.register_assert_rewrite("tests.support.compare")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR to run whole jobs on",
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A large, fractional-hour UTC offset exposes any accidental use of local time.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied(request, data_root) -> DataFolder:
    return DataFolder(data_root / request.config.getoption("--tables", "sf0.001"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> DataFolder:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> DataFolder:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large(spark):
    """Force small tables through the large-data code paths."""
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test on both the broadcast and the shuffle code paths."""
    if request.param == "large":
        request.getfixturevalue("large")
