"""Shared Spark session and table fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables, write_tables
from tests.support import LARGE_TABLE_CONF
from watchmill.session import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session. The time zone is deliberately far from UTC, since results must not depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("watchmill-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables():
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_TABLE_CONF):
        yield
