"""Small helpers for comparing Spark rows with expected rows."""

from __future__ import annotations

import math

import pyarrow.parquet as pq


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def as_set(rows, columns) -> dict:
    """Rows keyed by their full content (NaN-safe), with multiplicity."""
    out: dict = {}
    for r in rows:
        key = tuple(norm(r[c]) for c in columns)
        out[key] = out.get(key, 0) + 1
    return out


def spark_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def diff(actual, expected, columns, limit=5) -> str:
    a, e = as_set(actual, columns), as_set(expected, columns)
    missing = [k for k in e if a.get(k, 0) != e[k]][:limit]
    extra = [k for k in a if e.get(k, 0) != a[k]][:limit]
    return f"missing={missing}\nextra={extra}"
