"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lastro import runtime
from lastro.lakehouse import Lakehouse
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        runtime.session_builder("lastro-tests")
        # Allow two attempts per task, as on a cluster that retries after losing an executor.
        .master("local[*, 2]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        # A time zone with DST exposes any timezone-naive timestamp that is treated as an instant.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_export() -> str:
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_export() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_export(small_export, tmp_path_factory) -> str:
    """Extend the small export with ties, key collisions, boundary values and edge-case files."""
    return awkward.write(tmp_path_factory.mktemp("awkward"), small_export)


@pytest.fixture(params=["awkward_export", "medium_export"])
def export(request) -> str:
    """Parametrize a test over the edge-case export and one large enough for statistical checks."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"), Lakehouse.scratch(spark).database)
