"""Shared fixtures: a local Spark session and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from levybook.configuration import Configuration
from levybook.session import build_session
from tests import awkward
from tests.builders import write_tables

SETTINGS = {
    # Allow one retry per failed task, as on a cluster.
    "spark.master": "local[*,2]",
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
    "spark.sql.session.timeZone": "America/Santiago",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the generated datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session", params=["generated_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """The input directory, parametrized over the generated and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def config(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Configuration:
    """The small test configuration defined in :mod:`tests.builders`."""
    return Configuration(spark, write_tables(tmp_path_factory.mktemp("config")))


@pytest.fixture
def out(tmp_path: Path) -> str:
    """An output directory whose name needs escaping in a URI."""
    return str(tmp_path / "out put")
