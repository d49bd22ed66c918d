"""Shared Spark session and test-data folders for the test suite."""

from __future__ import annotations

import os
import tempfile

import pytest

from roomrate.session import build_session, ship_package


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "roomrate-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    })
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roomrate-test-ckpt-"))
    ship_package(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
