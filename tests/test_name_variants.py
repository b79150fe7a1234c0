"""Nearly equal loyalty names, against a comparison of all pairs."""

from __future__ import annotations

import unicodedata
from collections import Counter

from helpers import read_rows

from shopstream.operators.name_variants import name_variants, unknown_names
from shopstream.plans import catalog


def fold(name: str) -> str:
    # str.isspace also holds for four control characters, which none of the names here has.
    return unicodedata.normalize("NFC", "".join(c for c in name.lower() if not c.isspace()))


def edits(a: str, b: str) -> int | None:
    """0 or 1 edits, None for more: what is left between the common start and end decides."""
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    if a == b:
        return 0
    return 1 if a[1:] == b[1:] or a[1:] == b or a == b[1:] else None


def all_pairs(earned: dict, balances: dict) -> set:
    unknown = {name: fold(name) for name in earned if name not in balances}
    stored = {name: fold(name) for name in balances}
    pairs = ((a, b, edits(x, y)) for a, x in unknown.items() for b, y in stored.items() if abs(len(x) - len(y)) < 2)
    return {(a, b, n, *earned[a], balances[b]) for a, b, n in pairs if n is not None}


def test_stored_tables(spark, tables):
    purchases, points = Counter(), Counter()
    for r in catalog.purchase_rewards(spark, tables).collect():
        purchases[r["customerId"]] += 1
        points[r["customerId"]] += r["currentRewardPoints"]
    balances = {r["customerId"]: r["previousTotalPoints"] for r in read_rows(f"{tables}/reward_balances.parquet")}
    # Some of the stored names, as comparing all pairs in Python is slow.
    some = dict(sorted(balances.items())[::5])
    expected = all_pairs({name: (n, points[name]) for name, n in purchases.items() if name not in balances}, some)
    rows = [tuple(r) for r in catalog.customer_name_variants(spark, tables).collect()]
    assert len(rows) == len(set(rows))
    assert {r for r in rows if r[1] in some} == expected


def test_edits_at_any_place(spark):
    stored = ["Müller,Ana", "Lee,Bo", "LEE,bo", "x", "", "Ab,Cd", "aaaa,b"]
    earned = ["Müller,Ana", "MÜLLER , ana", "Muller,Ana", "Lee,B", "Lee,Bob", "ee,Bo", "Lee,oB", "y", "xy", "xyz", "bA,Cd", "aaa,b", "Lee,Bo", "aaaaa,b"]
    balances = spark.createDataFrame([(name, i or None) for i, name in enumerate(stored)], "customerId string, previousTotalPoints int")
    rewards = spark.createDataFrame([(name, 2**31 - 1) for name in earned * 2], "customerId string, currentRewardPoints int")
    found = name_variants(unknown_names(rewards, balances), balances).collect()
    expected = all_pairs({name: (2, 2**32 - 2) for name in earned}, {name: i or None for i, name in enumerate(stored)})
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert {(r["loyaltyId"], r["edits"]) for r in found if r["balanceId"] == stored[0]} == {(earned[0], 0), (earned[1], 0), (earned[2], 1)}
