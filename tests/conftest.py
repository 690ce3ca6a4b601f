"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from signalframe.session import build_session
from signalframe.sources.tables import TABLE_NAMES


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="signalframe-tests-")
    session = build_session(
        "local[8]",
        shuffle_partitions=8,
        spark__checkpoint__dir=os.path.join(scratch, "checkpoints"),
        spark__sql__warehouse__dir=os.path.join(scratch, "warehouse"),
        spark__driver__memory="8g",
    )
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="signalframe-case-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_for():
    cache = {}

    def get(folder: str):
        if folder not in cache:
            cache[folder] = duck(folder)
        return cache[folder]

    return get
