"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from travelbill.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint_root = tempfile.mkdtemp(prefix="travelbill-tests-")
    session = build_session(
        app_name="travelbill-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": checkpoint_root, "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")
