"""Comparison of Spark results with expected results in DuckDB SQL."""

from __future__ import annotations

import calendar
import datetime as dt
import decimal
import math
import os

TABLES = ("corpus_docs", "shard_files", "prompt_requests", "checkpoint_tensors", "run_configs",
          "vocab_files", "documents")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def plain(v):
    if isinstance(v, float):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            return calendar.timegm(v.timetuple()) * 1_000_000 + v.microsecond
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(plain(x) for x in v)
    return v


def _key(row):
    def k(v):
        if isinstance(v, float):
            return f"{v:.6e}"
        if isinstance(v, tuple):
            return "(" + ",".join(k(x) for x in v) + ")"
        return repr(v)
    return k(row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, folder: str, sql: str, key_cols=None, rel: float = 1e-9) -> int:
    """The DataFrame holds the same rows as the SQL (same columns, any order)."""
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(plain(x) for x in r) for r in df.select(*cols).collect()]
    want = [tuple(plain(x) for x in r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if key_cols:
        idx = [cols.index(c) for c in key_cols]
        got.sort(key=lambda r: _key(tuple(r[i] for i in idx)))
        want.sort(key=lambda r: _key(tuple(r[i] for i in idx)))
    else:
        got.sort(key=_key)
        want.sort(key=_key)
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"row differs:\n got  {str(g)[:600]}\n want {str(w)[:600]}"
    return len(got)
