"""Price outliers: error bounds of the quartiles, and summaries that are added day by day."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from helpers import spark_rows
from pyspark.sql import functions as F

from shopstream.operators import price_ranges
from shopstream.plans import catalog
from shopstream.streaming.merged_table import MergedTable


def within_bound(prices: list[float], value: float, p: float) -> bool:
    below, up_to = sum(x < value for x in prices), sum(x <= value for x in prices)
    return below <= (p + 0.01) * len(prices) and up_to >= (p - 0.01) * len(prices)


def test_stored_tables(spark, tables):
    departments = defaultdict(list)
    purchases = [r for r in spark_rows(catalog.mask_cards(spark, tables)) if math.isfinite(r["price"])]
    for r in purchases:
        departments[r["department"]].append(r["price"])
    width = 0.5
    found = catalog.department_price_outliers(spark, tables, width).collect()
    quartiles = {r["department"]: (r["lowerQuartile"], r["upperQuartile"]) for r in found}
    assert found and len({(r["department"], r["lowerQuartile"], r["upperQuartile"]) for r in found}) == len(quartiles)
    for department, (lower, upper) in quartiles.items():
        assert within_bound(departments[department], lower, 0.25) and within_bound(departments[department], upper, 0.75)
    expected = set()
    for r in purchases:
        if r["department"] in quartiles:
            lower, upper = quartiles[r["department"]]
            if r["price"] < lower - width * (upper - lower) or r["price"] > upper + width * (upper - lower):
                expected.add((r["log_partition"], r["log_offset"], r["record_key"], r["department"], r["price"]))
    assert len(found) == len(expected) and {tuple(r)[:5] for r in found} == expected


@pytest.fixture(scope="module")
def purchases(spark):
    """60,000 made-up prices of ten days, the days' prices far apart, sorted."""
    return spark.range(60_000).selectExpr(
        "timestamp_seconds(1736000000 + id * 14) AS log_time", "IF(id % 3 = 0, NULL, 'toys') AS department",
        "CASE WHEN id % 1000 = 7 THEN double('NaN') WHEN id % 1000 = 8 THEN double('-Infinity') ELSE CAST(id AS DOUBLE) END AS price",
    )


def test_days_are_added_without_reading_earlier_ones(spark, purchases, tmp_path):
    table = lambda: MergedTable(spark, str(tmp_path / "summaries"), price_ranges.SUMMARY_DDL, price_ranges.merged_prices)
    days = sorted(r[0] for r in purchases.select(F.to_date("log_time")).distinct().collect())
    for last in (days[0], days[3], days[3], days[-1]):
        # What was summed up before is given with other prices now, which must not count.
        old = table().version
        again = purchases.where(f"log_time < DATE'{last}' + INTERVAL '1' DAY")
        if old is not None:
            again = again.withColumn("price", F.expr(f"IF(unix_date(CAST(log_time AS DATE)) <= {old}, -1D, price)"))
        catalog.add_days(table(), again)
    assert table().read().count() == 2 * len(days)
    usual = {r["department"]: r for r in price_ranges.usual_prices(table().read()).collect()}
    assert set(usual) == {None, "toys"}
    for department, r in usual.items():
        prices = [x["price"] for x in purchases.collect() if x["department"] == department and math.isfinite(x["price"])]
        assert within_bound(prices, r["lowerQuartile"], 0.25) and within_bound(prices, r["upperQuartile"], 0.75)


def test_no_purchases(spark, purchases, tmp_path):
    table = MergedTable(spark, str(tmp_path / "summaries"), price_ranges.SUMMARY_DDL, price_ranges.merged_prices)
    catalog.add_days(table, purchases.where("false"))
    assert table.version is None and price_ranges.usual_prices(table.read()).count() == 0
