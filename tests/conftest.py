"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shiftledger import Warehouse, build_session
from shiftledger.scaling.ordered import MAX_GROUP_ROWS_SETTING
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Local Spark session in a time zone with daylight saving time, to expose time zone dependencies."""
    session = build_session(
        "shiftledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark: SparkSession) -> SparkSession:
    """Spark session with a low group size limit, so that small groups are treated as oversized."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "6")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Directory containing the provided test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory containing small tables of edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["data_dir", "odd_dir"])
def either_dir(request: pytest.FixtureRequest) -> str:
    """Data directory, parametrized over the provided and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def odd_warehouse(warehouse: Warehouse, odd_dir: str) -> Warehouse:
    """A warehouse with the edge-case tables attached."""
    warehouse.attach_folder(odd_dir)
    return warehouse
