"""The test tables, DuckDB views over them, and the comparison of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("indicator_panel", "countries", "area_registry")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the tables of ``base`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float) and math.isnan(v):
        return (1, "")
    return (2, repr(v) if not isinstance(v, (int, float)) else f"{float(v):+.6e}")


def same_value(a, b, tol: float = 1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, tol: float = 1e-7) -> None:
    """Both sides hold the same multiset of rows, doubles within ``tol``."""
    left = sorted((tuple(r) for r in spark_rows), key=lambda r: tuple(_key(v) for v in r))
    right = sorted((tuple(r) for r in duck_rows), key=lambda r: tuple(_key(v) for v in r))
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for x, y in zip(left, right):
        assert len(x) == len(y)
        assert all(same_value(a, b, tol) for a, b in zip(x, y)), f"{x} != {y}"
