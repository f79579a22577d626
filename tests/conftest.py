"""Shared fixtures: one local Spark session and DuckDB views over the landed tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from marketbars.session import build_session

TABLES = ["ticker_lines", "feed_requests", "feed_bars", "panel_bars"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="marketbars-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    """The sf0.01 table set."""
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def small_tables_dir() -> str:
    """The sf0.001 table set."""
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def duck(tables_dir):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    yield con
    con.close()
