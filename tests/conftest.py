"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests import fleets
from wearwatch.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler (C2).
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_fleet() -> str:
    """Data directory with about 2,000 readings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_fleet() -> str:
    """Data directory with about 20,000 readings, enough to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory, small_fleet) -> str:
    """Data directory with a few hundred rows covering every data quality issue the jobs must handle."""
    return fleets.write_tables(
        tmp_path_factory.mktemp("awkward"), **fleets.make_edge_case_tables(small_fleet)
    )


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory, small_fleet) -> str:
    """Data directory in which all tables except the stored models are empty."""
    return fleets.write_tables(
        tmp_path_factory.mktemp("empty"), **fleets.make_empty_tables(small_fleet)
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
