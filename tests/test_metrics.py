"""The counts of a run, against the queries for each of its parts."""

from __future__ import annotations

from collections import Counter

import model
import pytest

from shopstream.plans import catalog
from shopstream.schemas import TOPIC_LOG_DDL
from shopstream.sources.tables import read_table


def kind_of(value: str | None, fields) -> str | None:
    if value is None or not value.strip() or value.strip() == "null":
        return "no_value"
    if model.try_decode(value, fields)[0] is not None:
        return None
    try:
        return "bad_field" if isinstance(model.json.loads(value), dict) else "not_an_object"
    except ValueError:
        return "not_an_object"


def test_counts_equal_the_parts(spark, tables):
    rows = catalog.processor_metrics(spark, tables).collect()
    counts = {tuple(r)[:3]: r["records"] for r in rows}
    assert len(rows) == len(counts) == 15
    for topic, log, fields in (
        ("orders-input", "order_log", model.ORDER_FIELDS), ("purchase-input", "purchase_log", model.PURCHASE_FIELDS)
    ):
        copies = read_table(spark, tables, log).collect()
        records = {(r["log_partition"], r["log_offset"]): r["record_value"] for r in copies}
        assert counts[topic, "read", "all"] == len(copies)
        assert counts[topic, "copies_dropped", "all"] == len(copies) - len(records)
        kinds = Counter(kind_of(v, fields) for v in records.values())
        for kind in ("no_value", "not_an_object", "bad_field"):
            assert counts[topic, "quarantined", kind] == kinds[kind], (topic, kind)
    assert counts["purchase-input", "quarantined", "no_card"] == catalog.require_card(spark, tables).count()
    assert counts["orders-input", "written", "alerts-output"] == catalog.order_alerts(spark, tables).count()
    assert counts["purchase-input", "written", "alerts-output"] == catalog.purchase_alerts(spark, tables).count()
    masked = counts["purchase-input", "written", "purchase-masked-topic"]
    assert masked == counts["purchase-input", "written", "reward-accumulator-output"] == catalog.mask_cards(spark, tables).count()
    aside = sum(n for (topic, metric, _), n in counts.items() if (topic, metric) == ("purchase-input", "quarantined"))
    assert counts["purchase-input", "read", "all"] == counts["purchase-input", "copies_dropped", "all"] + aside + masked


@pytest.mark.parametrize("value", ["null", '{"creditCardNumber":"1-2-3-4"}'])
def test_nothing_put_out_and_nothing_read(spark, tmp_path, value):
    one = spark.createDataFrame([(0, 0, None, "k", value)], TOPIC_LOG_DDL)
    for name, log in (("order_log", one.limit(0)), ("purchase_log", one)):
        log.write.parquet(f"{tmp_path}/{name}.parquet")
    counts = {tuple(r)[:3]: r["records"] for r in catalog.processor_metrics(spark, str(tmp_path)).collect()}
    assert len(counts) == 15 and sum(n for (topic, *_), n in counts.items() if topic == "orders-input") == 0
    assert counts["purchase-input", "written", "purchase-masked-topic"] == (value != "null")
