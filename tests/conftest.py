"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os

import pytest

from paddock.session import local_session, ship_package


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4)
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
