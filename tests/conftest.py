"""Shared fixtures: a local Spark session, and table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable; a sibling ``odd`` set has nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from comparing import data_dir
from ordermart.session import build_session

# Collected timestamps are shown in the process time zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ordermart-tests-")
    session = build_session(master="local[4]", app_name="ordermart-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                   "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request) -> str:
    return str(data_dir() / request.param)
