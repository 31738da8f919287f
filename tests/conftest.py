"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from functools import partial

import pytest

from tests import odd_data
from vendaval.runtime.session import changed_settings, session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone with DST gaps at midnight, which must not affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small, handcrafted tables covering every kind of dirty data."""
    return odd_data.write_test_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write the same tables as `odd_dir`, but with no rows."""
    return odd_data.write_test_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session")
def settings(spark):
    """Provide a context manager that temporarily overrides session settings."""
    return partial(changed_settings, spark)


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
