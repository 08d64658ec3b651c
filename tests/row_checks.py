"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]

INPUT_TABLES = ("payments", "payment_feed", "review_requests")


def data_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, sql: str, root: str):
    """The Spark result and the DuckDB statement return the same multiset of rows and the same columns."""
    rel = duck(root).sql(sql)
    expected_cols = list(rel.columns)
    expected = rel.fetchall()
    got = spark_df.collect()
    assert list(spark_df.columns) == expected_cols, (list(spark_df.columns), expected_cols)
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert a == b, (a, b)
