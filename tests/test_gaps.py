"""Ranges of offsets against a scan of the sorted offsets."""

from __future__ import annotations

from collections import defaultdict

import pytest
from helpers import spark_rows
from pyspark.sql import functions as F

from shopstream.operators.gaps import offset_ranges
from shopstream.plans import catalog
from shopstream.sources.tables import read_table


def scanned(rows: list[dict]) -> set[tuple]:
    times, copies = defaultdict(dict), defaultdict(int)
    for r in rows:
        times[r["log_partition"]][r["log_offset"]] = r["log_time"]
        copies[r["log_partition"], r["log_offset"]] += 1
    found = set()
    for partition, time in times.items():
        first = last = None
        for offset in [*sorted(time), None]:
            if last is not None and offset != last + 1:
                more = sum(copies[partition, o] - 1 for o in range(first, last + 1))
                found.add((partition, first, last, True, last - first + 1, more, time[first], time[last]))
                if offset is not None:
                    found.add((partition, last + 1, offset - 1, False, offset - last - 1, 0, time[last], time[offset]))
            if last is None or offset != last + 1:
                first = offset
            last = offset
    return found


@pytest.mark.parametrize("chunk", [1_000_000, 7])
def test_ranges_of_a_topic_with_holes(spark, tables, chunk):
    log = read_table(spark, tables, "order_log").where(F.pmod(F.xxhash64(F.expr("log_offset DIV 5")), F.lit(9)) > 1)
    found = offset_ranges(log, chunk).collect()
    expected = scanned(spark_rows(log))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert any(not r["landed"] for r in found)


def test_both_topics_and_no_rows(spark, tables):
    rows = spark_rows(catalog.topic_gap_audit(spark, tables))
    for topic, name in (("orders-input", "order_log"), ("purchase-input", "purchase_log")):
        found = {tuple(r.values())[1:] for r in rows if r["input_topic"] == topic}
        assert found == scanned(spark_rows(read_table(spark, tables, name)))
    assert offset_ranges(read_table(spark, tables, "order_log").limit(0)).count() == 0
