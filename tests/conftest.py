"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

import os
import tempfile

import pytest

from caisse.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001 and sf0.01")
    return root


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[4]", shuffle_partitions=4, app_name="caisse-tests",
                          checkpoint_dir=tempfile.mkdtemp(prefix="caisse-test-"))
    yield spark


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")
