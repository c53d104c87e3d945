"""Shared fixtures: one local Spark session and DuckDB comparisons.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import pytest


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from quotehouse.session import build_session

    scratch = tempfile.mkdtemp(prefix="quotehouse-tests-")
    session = build_session("local[4]", app="quotehouse-tests", shuffle_partitions=4,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duckdb_rows(sql: str, root: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for table in ["stocks", "accounts", "stock_orders", "trades", "daily_prices",
                  "quote_responses"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    assert len(actual) == len(expected), (len(actual), len(expected))
    diffs = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not diffs, diffs[:5]


__all__ = ["data_dir", "rows_of", "duckdb_rows", "assert_same_rows"]
