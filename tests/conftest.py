"""Shared fixtures: one local Spark session, the test-data folders, and DuckDB over them."""

from __future__ import annotations

import logging
import os
import tempfile

import duckdb
import pytest

from platewise.session import local_session

SOURCE_TABLES = [
    "order_docs",
    "restaurant_docs",
    "user_docs",
    "bonus_outbox",
    "bonus_users",
    "bonus_ranks",
    "courier_feed",
    "delivery_feed",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, 4, app="platewise-tests")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="platewise-tests-"))
    logging.getLogger("pyspark").setLevel(logging.CRITICAL)
    yield session


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return path


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the source tables as views."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con
