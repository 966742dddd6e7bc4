"""Shared fixtures: one local Spark session, the test data folders, and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import pytest

from rivulet.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="rivulet-tests", checkpoint_dir=tempfile.mkdtemp(prefix="rivulet-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
