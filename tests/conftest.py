"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from barcast.settings import BROADCAST_ROWS, SLICE_ROWS, session_builder
from tests.support import override_conf


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("barcast-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with daylight saving time to verify that results don't depend on it.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_data_dir("sf0.1")


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so that small inputs exercise the large-table code paths."""
    thresholds = {
        SLICE_ROWS.key: 8,
        BROADCAST_ROWS.key: 0,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    }
    with override_conf(spark, thresholds):
        yield
