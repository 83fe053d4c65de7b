"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and ``odd``).
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from ovenbird.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", app_name="ovenbird-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(scratch / "checkpoints"),
                                   "spark.sql.autoBroadcastJoinThreshold": "10MB"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def folder(scratch, request) -> str:
    """A fresh folder for one test."""
    return tempfile.mkdtemp(prefix=request.node.originalname[:40] + "-", dir=scratch)
