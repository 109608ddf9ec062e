"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from civicflow.operators.sequences import MIN_SLICE_ROWS_CONF
from civicflow.session import default_settings, create_local_session
from tests.odd_city import odd_tables
from tests.records import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session whose time zone has a half-hour offset and DST; neither may affect results."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_local_session(cores=3, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_city(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables from `odd_tables` to a temporary directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("odd_city"), **odd_tables())


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the slice size so that even small keys are treated as skewed, split and merged back."""
    with default_settings(spark, {MIN_SLICE_ROWS_CONF: "3"}):
        yield
