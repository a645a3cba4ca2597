"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import tempfile

import pytest

from lumenpost.session import build_session
from table_checks import scale_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="lumenpost-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lumenpost-tests-"))
    yield session


@pytest.fixture(scope="session")
def small():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return scale_dir("odd")
