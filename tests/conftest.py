"""Test session: a small local Spark session shared by all tests."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from storelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    # A catalog of its own for the tests, in a fresh temporary folder.
    warehouse = tempfile.mkdtemp(prefix="storelens-warehouse-")
    session = build_session("local[*]", shuffle_partitions=8, conf={"spark.sql.warehouse.dir": warehouse})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
