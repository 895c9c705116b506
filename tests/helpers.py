"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if hasattr(v, "tzinfo") and hasattr(v, "timestamp") and hasattr(v, "hour"):
        return round(v.timestamp(), 6)
    return v


def normalised(rows) -> list[tuple]:
    """Rows as sorted tuples with floats rounded and instants as epoch seconds."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def duckdb_rows(base: str, sql: str, tables=("strike_store", "strike_ledger", "strike_feed", "state_shapes", "feed_files")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same(spark_df, expected_rows):
    got = normalised(spark_df.collect())
    exp = normalised(expected_rows)
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} expected"
    assert got == exp
