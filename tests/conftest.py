"""Shared fixtures: one local Spark session and DuckDB views over the extracts."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from lossaudit.session import local_session
from lossaudit.sources.tables import SCHEMAS

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(DATA_DIR, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    s = local_session(8, "lossaudit-tests")
    s.conf.set("spark.sql.shuffle.partitions", "8")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lossaudit-ckpt-"))
    yield s


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    con = duck_for(sf_dir("0.01"))
    yield con
    con.close()
