"""Compare a query's DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, tables_dir: str) -> "Result":
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


class Result:
    """Column names and rows as plain Python values (NULL is None, NaN stays NaN)."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]

    def __len__(self):
        return len(self.rows)


def collect(df) -> Result:
    return Result(df.columns, df.collect())


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _rows(res: Result) -> list[tuple]:
    return [tuple(_norm_value(x) for x in rec) for rec in res.rows]


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) if not isinstance(x, (int, float)) else (1, x) for x in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: Result, expected: Result, key: list[str] | None = None, rel=1e-9, abs_=1e-9):
    """Same columns and the same multiset of rows, floats compared with tolerance."""
    if not isinstance(actual, Result):
        actual = collect(actual)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = _rows(actual)
    e = _rows(expected)
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort(r):
        return _key(tuple(r[i] for i in idx))

    a.sort(key=sort)
    e.sort(key=sort)
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def tables_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
