"""Reports against plain Python over the masked purchases."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import model
from helpers import as_set, spark_rows
from shopstream.plans import catalog
from shopstream.sources.tables import read_table


def total_of(r: dict) -> float:
    return model.total(r["quantity"], r["price"])


def loyalty_of(r: dict) -> str:
    return model.loyalty_id(r["lastName"], r["firstName"])


def test_resent_purchases(spark, tables):
    log = {(r["log_partition"], r["log_offset"]): r for r in read_table(spark, tables, "purchase_log").collect()}
    masked = spark_rows(catalog.mask_cards(spark, tables))
    same = defaultdict(list)
    for r in masked:
        record = log[r["log_partition"], r["log_offset"]]
        same[record["record_key"], record["record_value"]].append((record["log_time"], r["log_partition"], r["log_offset"], r))
    expected = []
    for records in same.values():
        (_, partition, offset, _), *again = sorted(records, key=lambda x: x[:3])
        expected += [
            {
                "log_partition": r["log_partition"], "log_offset": r["log_offset"], "record_key": r["record_key"], "first_partition": partition,
                "first_offset": offset, "customerId": loyalty_of(r), "extraPoints": model.points(total_of(r)), "extraAlert": model.above(total_of(r)),
            }
            for *_, r in again
        ]
    found = catalog.resent_purchase_audit(spark, tables)
    rows = spark_rows(found)
    assert expected and as_set(rows, found.columns) == as_set(expected, found.columns)
    assert len(rows) + len(same) == len(masked)


def test_identity_conflicts(spark, tables):
    pairs, points = Counter(), Counter()
    for r in spark_rows(catalog.mask_cards(spark, tables)):
        if r["customerId"] is not None:
            pairs[r["customerId"], loyalty_of(r)] += 1
            points[r["customerId"], loyalty_of(r)] += model.points(total_of(r))
    customers, names = Counter(name for _, name in pairs), Counter(customer for customer, _ in pairs)
    expected = {(c, n, customers[n], names[c], k, points[c, n]) for (c, n), k in pairs.items() if customers[n] > 1 or names[c] > 1}
    rows = catalog.loyalty_identity_audit(spark, tables).collect()
    assert expected and {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_store_sales(spark, tables):
    groups = defaultdict(list)
    for r in spark_rows(catalog.mask_cards(spark, tables)):
        groups[r["purchaseDate"] and r["purchaseDate"].date(), r["storeId"], r["department"]].append(r)
    rows = catalog.daily_store_sales(spark, tables).collect()
    assert len(rows) == len(groups)
    for r in rows:
        group = groups[r["saleDate"], r["storeId"], r["department"]]
        totals = [total_of(x) for x in group]
        assert (r["purchases"], r["units"], r["highValuePurchases"]) == (len(group), sum(x["quantity"] for x in group), sum(map(model.above, totals)))
        assert math.isclose(r["revenue"], math.fsum(t for t in totals if math.isfinite(t)), rel_tol=1e-12, abs_tol=1e-9)
