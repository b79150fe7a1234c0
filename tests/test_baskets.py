"""Items bought together, against counting all pairs in Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

from helpers import spark_rows

from shopstream.operators.baskets import basket_items, items_bought_together
from shopstream.plans import catalog


def count_pairs(purchases: list[dict]) -> dict:
    baskets = defaultdict(set)
    for r in purchases:
        if None not in (r["customerId"], r["itemPurchased"], r["purchaseDate"]) and r["quantity"] > 0:
            baskets[r["customerId"], r["purchaseDate"].date()].add(r["itemPurchased"])
    single = Counter(item for items in baskets.values() for item in items)
    pairs = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    return {(a, b): (n, single[a], single[b], n * len(baskets) / (single[a] * single[b])) for (a, b), n in pairs.items()}


def assert_equal(found, expected):
    rows = {(r["itemA"], r["itemB"]): tuple(r)[2:] for r in found}
    assert len(found) == len(rows) and rows.keys() == expected.keys()
    for pair, values in expected.items():
        assert rows[pair][:3] == values[:3] and math.isclose(rows[pair][3], values[3], rel_tol=1e-12)


def test_stored_tables(spark, tables):
    expected = count_pairs(spark_rows(catalog.mask_cards(spark, tables)))
    assert expected
    assert_equal(catalog.items_bought_together(spark, tables).collect(), expected)


def test_large_baskets_are_cut_into_blocks(spark):
    """One customer buys 120 items a day, most of them several times; others buy few."""
    rows = spark.range(3000).selectExpr(
        "IF(id % 5 = 0, concat('c', id % 50), 'busy') AS customerId", "IF(id % 97 = 0, '', concat('item ', id * 7 % 120)) AS itemPurchased",
        "timestamp_ntz'2025-03-01 23:59:59' + make_dt_interval(CAST(id % 2 AS INT)) AS purchaseDate", "CAST(id % 11 AS INT) - 1 AS quantity",
    )
    expected = count_pairs(spark_rows(rows))
    for items_per_block in (7, 1000):
        assert_equal(items_bought_together(basket_items(rows), items_per_block).collect(), expected)
