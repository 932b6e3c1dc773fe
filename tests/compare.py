"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, dict):
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("v", v)


def _close(a, b, rel=1e-9):
    if a == b:
        return True
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "list" and b[0] == "list" and len(a[1]) == len(b[1]):
        return all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return False


def _key(row):
    return tuple((str(type(v[1])), repr(v[1]) if v[0] != "num" else f"{v[1]:.12e}") for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9) -> None:
    """Same multiset of rows, columns by position, numbers within ``rel``."""
    got = sorted(rows_of_spark(spark_df), key=_key)
    want = sorted(rows_of_duckdb(con, sql), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), f"width {len(g)} != {len(w)}"
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            only_got = [r for r in got if not any(_same(r, x, rel) for x in want)]
            only_want = [r for r in want if not any(_same(r, x, rel) for x in got)]
            raise AssertionError(f"only in Spark: {only_got[:5]}; only in SQL: {only_want[:5]}")


def _same(a, b, rel) -> bool:
    return len(a) == len(b) and all(_close(p, q, rel) for p, q in zip(a, b))
