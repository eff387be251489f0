"""Shared fixtures: one local Spark session and the test tables."""

from __future__ import annotations

import datetime
import decimal
import os
import tempfile

import duckdb
import pytest

from feedlane.session import builder

FEED_TABLES = ("pin_feed", "geo_feed", "user_feed", "stream_records", "access_keys")


def data_dir(name: str) -> str:
    """A folder of test tables: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        builder("local[4]", shuffle_partitions=8)
        .config("spark.checkpoint.dir", state)
        .config("spark.sql.warehouse.dir", os.path.join(state, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the feed tables of ``root`` as views, times in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> list:
    """Rows as a sorted list of normalized tuples, for multiset comparison."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
