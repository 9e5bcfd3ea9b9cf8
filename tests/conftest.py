"""Shared Spark session for the tests: local mode, 8 shuffle partitions, UTC."""

from __future__ import annotations

import os

import pytest

from postlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = build_session(
        "local[4]",
        app="postlake-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": str(shared)},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]
