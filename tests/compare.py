"""Comparing Spark results with expected rows (DuckDB statements or plain Python)."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def data_dir(name: str) -> str:
    """Folder of one copy of the test tables (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)



def duckdb_rows(folder: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in os.listdir(folder):
        if t.endswith(".parquet"):
            con.execute(f"CREATE VIEW {t[:-8]} AS SELECT * FROM read_parquet('{folder}/{t}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, columns) -> list[tuple]:
    out = []
    for r in rows:
        get = r.asDict() if hasattr(r, "asDict") else r
        out.append(tuple(_norm(get[c]) for c in columns))
    return sorted(out, key=repr)


def assert_same_rows(df, expected: list[dict], columns=None):
    columns = columns or df.columns
    got = normalized(df.collect(), columns)
    want = normalized(expected, columns)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
