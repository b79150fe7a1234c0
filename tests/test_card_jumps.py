"""Cards used in two stores within minutes, against a sorted scan. All card numbers are made up."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import model
import pytest
from pyspark.sql import functions as F

from shopstream.operators.card_jumps import card_store_jumps, card_uses
from shopstream.plans import catalog

START = dt.datetime(2025, 1, 1)


def scan(purchases: list[dict], minutes: int) -> set:
    cards = defaultdict(list)
    for r in purchases:
        digits = re.sub("[^0-9]", "", r["creditCardNumber"] or "")
        if len(digits) == 16 and r["storeId"] is not None and r["purchaseDate"] is not None:
            cards[digits].append((r["purchaseDate"], r["log_partition"], r["log_offset"], r))
    found = set()
    for uses in cards.values():
        uses.sort(key=lambda x: x[:3])
        for (t0, p0, o0, r0), (t, p, o, r) in zip(uses, uses[1:]):
            if r0["storeId"] != r["storeId"] and t - t0 <= dt.timedelta(minutes=minutes):
                seconds = (t - t0) // dt.timedelta(seconds=1)
                found.add((p, o, r["record_key"], model.mask(r["creditCardNumber"]), r["storeId"], t, p0, o0, r0["storeId"], seconds))
    return found


@pytest.mark.parametrize("minutes", [10, 3000])
def test_stored_tables(spark, tables, minutes):
    purchases = [r.asDict() for r in catalog.purchase_source(spark, tables).collect()]
    rows = [tuple(r) for r in catalog.card_store_jumps(spark, tables, minutes).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == scan(purchases, minutes)


def test_one_busy_card(spark):
    """Thousands of uses of one card, many at the same time, some before 1970, each landed twice."""
    draw = random.Random(5)
    cards = ["1234-5678-9012-3456", "1234567890123456", "1234 5678 9012 3456---", "1-2", None]
    rows = [
        (i % 3, i, f"k{i}", draw.choice(cards), draw.choice(["s1", "s1", "s2", None]), draw.choice([START, dt.datetime(1969, 12, 31, 20)])
         + dt.timedelta(seconds=draw.randrange(400_000), microseconds=draw.choice([0, 0, 999_999])))
        for i in range(4000)
    ]
    rows += [(0, 5000, "limit", cards[0], "s1", dt.datetime(2026, 1, 1)), (0, 5001, "limit", cards[1], "s2", dt.datetime(2026, 1, 1, 0, 10)),
             (0, 5002, "over", cards[1], "s1", dt.datetime(2026, 1, 1, 0, 20, 0, 1)), (0, 5003, "no date", cards[1], "s2", None)]
    ddl = "log_partition int, log_offset long, record_key string, creditCardNumber string, storeId string, purchaseDate timestamp_ntz"
    table = spark.createDataFrame(rows * 2, ddl)
    expected = scan([r.asDict() for r in spark.createDataFrame(rows, ddl).collect()], 10)
    uses = card_uses(table)
    found = card_store_jumps(uses).collect()
    assert len(found) == len(expected) > 500 and {tuple(r) for r in found} == expected
    assert [r["log_offset"] for r in found if r["log_offset"] >= 5000] == [5001]
    assert uses.where(F.concat_ws(" ", *uses.columns).rlike("1234.?5678")).count() == 0
