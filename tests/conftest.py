"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from entrisk.session import local_session
from entrisk.sources.tables import SCHEMAS, table_path

def data_root(scale: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)

@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="entrisk-test-", dir="/tmp")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints")
    yield session
    session.stop()

@pytest.fixture(scope="session")
def root() -> str:
    return data_root("sf0.01")

@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    yield con
    con.close()

@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="entrisk-case-", dir="/tmp")
