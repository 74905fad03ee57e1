"""Shared fixtures: one local Spark session and the folder of test tables.

The test tables live under the folder named by ``TEST_DATA_DIR`` (with ``sf0.001``,
``sf0.01`` and ``sf0.1`` inside).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from rateseries.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[8]",
        app_name="rateseries-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rateseries-ckpt-"))
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
