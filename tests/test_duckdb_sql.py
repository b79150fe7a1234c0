"""Batch queries against the DuckDB statements of what they return."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from shopstream.plans import catalog
from shopstream.plans import duckdb_sql as sql

CASES = [
    ("dedupe_order_log", sql.DISTINCT_ORDER_LOG_SQL),
    ("dedupe_purchase_log", sql.DISTINCT_PURCHASE_LOG_SQL),
    ("order_source", sql.ORDER_SOURCE_SQL),
    ("purchase_source", sql.PURCHASE_SOURCE_SQL),
    ("order_line_total", sql.ORDER_LINE_TOTAL_SQL),
    ("purchase_line_total", sql.PURCHASE_LINE_TOTAL_SQL),
    ("high_value_orders", sql.HIGH_VALUE_ORDERS_SQL),
    ("mask_cards", sql.MASK_CARDS_SQL),
    ("require_card", sql.REQUIRE_CARD_SQL),
    ("reward_customer_id", sql.REWARD_CUSTOMER_ID_SQL),
    ("reward_points", sql.REWARD_POINTS_SQL),
]


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows, columns):
    out = {}
    for r in rows:
        key = tuple(norm(r[c]) for c in columns)
        out[key] = out.get(key, 0) + 1
    return out


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("order_log", "purchase_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name,statement", CASES)
def test_query_matches_sql(spark, tables, duck, name, statement):
    df = getattr(catalog, name)(spark, tables)
    got = [r.asDict() for r in df.collect()]
    cur = duck.execute(statement)
    cols = [d[0] for d in cur.description]
    want = [dict(zip(cols, row)) for row in cur.fetchall()]
    assert set(df.columns) == set(cols)
    assert len(got) == len(want)
    assert bag(got, df.columns) == bag(want, df.columns)
