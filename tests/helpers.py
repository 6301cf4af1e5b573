"""Shared helpers of the test suite."""

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["chain_txns", "blocks", "crimes", "api_responses", "price_ticks", "econ_observations", "index_bars",
          "countries"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(got, expected, rel=1e-9):
    """Compare two row lists ignoring order; floats with a relative tolerance."""
    got, expected = rows_of(got), rows_of(expected)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)
