"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import os

import pytest

from barrelwise.session import OUTPUT_ROOT_CONF, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", "barrelwise-tests", 8,
                            {"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set(OUTPUT_ROOT_CONF, str(tmp_path_factory.mktemp("outputs")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and the odd-row copy beside them)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
