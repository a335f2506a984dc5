"""Fixtures shared by the tests."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from matinee.session import build_session
from tests.odd_tables import build_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone far from UTC, since no result should depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the supplied dataset at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small, skewed tables of edge-case rows and return their directory."""
    return str(write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables()))


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides one Spark config value."""

    @contextmanager
    def override_conf(key: str, value: str):
        original_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, original_value)

    return override_conf


@pytest.fixture
def no_broadcasts(setting):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
