"""Shared fixtures: one local session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from quarry.core.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    extra = {}
    ckpt = tempfile.mkdtemp(prefix="quarry-test-ckpt-")
    extra["spark.checkpoint.dir"] = ckpt
    s = build_session(master="local[4]", shuffle_partitions=4, extra=extra)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(s.conf.get("spark.checkpoint.dir"))
    yield s
