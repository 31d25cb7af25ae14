"""Shared fixtures: one local Spark session, the test tables, and a DuckDB reader."""

from __future__ import annotations

import os

import pytest

from compare import data_root, duck_views
from orderlens.session import checkpoint_root, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="orderlens-tests")
    checkpoint_root(session)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_views(sf001)
