"""Shared fixtures: one local Spark session per test run and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from tillwise.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="tillwise-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "UTC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    """A new empty folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="tillwise-test-")
