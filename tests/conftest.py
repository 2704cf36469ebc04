"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from flumen.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="flumen-tests",
        **{"spark__sql__shuffle__partitions": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flumen-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def work(spark) -> str:
    """A fresh folder for one test's outputs and checkpoints."""
    return tempfile.mkdtemp(prefix="case-", dir=checkpoint_root(spark))
