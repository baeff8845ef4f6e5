"""Runs reference SQL in DuckDB over a folder of Parquet tables and compares rows with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from quarry.plans.reference_sql import reference_sql


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(base)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(values, digits=9):
    return [tuple(_norm(v, digits) for v in r) for r in values]


def duck_rows(base: str, name: str, digits=9):
    return rows_of(duck(base).execute(reference_sql(name)).fetchall(), digits)


def spark_rows(df, digits=9):
    return rows_of([tuple(r) for r in df.collect()], digits)


def _split(row):
    key = tuple(v for v in row if not isinstance(v, float))
    nums = tuple(v for v in row if isinstance(v, float))
    return key, nums


def assert_close(got, want, atol):
    """Rows match by their non-float fields; float fields within ``atol``."""
    g = sorted(_split(r) for r in got)
    w = sorted(_split(r) for r in want)
    assert [k for k, _ in g] == [k for k, _ in w], _diff(got, want)
    for (_, a), (_, b) in zip(g, w):
        assert all(abs(x - y) <= atol for x, y in zip(a, b)), (a, b)


def assert_same(df, base: str, name: str, ordered: bool = False, digits: int = 9, atol: float | None = None):
    got = spark_rows(df, digits)
    want = duck_rows(base, name, digits)
    if atol is not None:
        assert_close(got, want, atol)
    elif ordered:
        assert got == want, _diff(got, want)
    else:
        assert Counter(got) == Counter(want), _diff(got, want)


def _diff(got, want):
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}"
