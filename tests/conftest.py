"""Shared fixtures: one local Spark session and the sample landing folders.

The folder holding the sample landings ``sf0.001``, ``sf0.01`` and ``sf0.1``
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from tiendalake.session import build_session

    session = build_session(master="local[*]", shuffle_partitions=8, app="tiendalake-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def landing_small() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def landing() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def landing_odd() -> str:
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd landing next to the samples")
    return path
