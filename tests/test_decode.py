"""Decoding of the landed topics against the plain-Python model."""

from __future__ import annotations

import datetime as dt

import model
from helpers import diff, read_rows, spark_rows

from shopstream.operators.decode import decode_records
from shopstream.plans import catalog
from shopstream.schemas import ORDER_FIELDS, PURCHASE_FIELDS

ORDER_COLS = ["log_partition", "log_offset", "record_key"] + [n for n, _ in model.ORDER_FIELDS]
PURCHASE_COLS = ["log_partition", "log_offset", "record_key"] + [n for n, _ in model.PURCHASE_FIELDS]


def expected_decode(path, fields):
    accepted, rejected = {}, {}
    for r in read_rows(path):
        rec, fault = model.try_decode(r["record_value"], fields)
        key = (r["log_partition"], r["log_offset"])
        if rec is None:
            rejected[key] = {"log_partition": key[0], "log_offset": key[1], "record_key": r["record_key"]}
        else:
            accepted[key] = {"log_partition": key[0], "log_offset": key[1], "record_key": r["record_key"], **rec}
    return list(accepted.values()), list(rejected.values())


def test_order_source_matches_model(spark, tables):
    expected, rejects = expected_decode(f"{tables}/order_log.parquet", model.ORDER_FIELDS)
    actual = spark_rows(catalog.order_source(spark, tables))
    assert len(actual) == len(expected)
    assert diff(actual, expected, ORDER_COLS) == "missing=[]\nextra=[]"
    got_rejects = spark_rows(catalog.order_decode_rejects(spark, tables))
    assert all(r["reason"] for r in got_rejects)
    cols = ["log_partition", "log_offset", "record_key"]
    assert diff(got_rejects, rejects, cols) == "missing=[]\nextra=[]"


def test_purchase_source_matches_model(spark, tables):
    expected, rejects = expected_decode(f"{tables}/purchase_log.parquet", model.PURCHASE_FIELDS)
    actual = spark_rows(catalog.purchase_source(spark, tables))
    assert len(actual) == len(expected)
    assert diff(actual, expected, PURCHASE_COLS) == "missing=[]\nextra=[]"
    # decode faults plus null cards, with different reasons, no payload column
    got = catalog.purchase_decode_rejects(spark, tables)
    assert got.columns == ["log_partition", "log_offset", "record_key", "reason"]
    got_rows = spark_rows(got)
    null_cards = [r for r in expected if r["creditCardNumber"] is None]
    cols = ["log_partition", "log_offset", "record_key"]
    want = rejects + [{c: r[c] for c in cols} for r in null_cards]
    assert diff(got_rows, want, cols) == "missing=[]\nextra=[]"
    card_keys = {(r["log_partition"], r["log_offset"]) for r in null_cards}
    reasons_card = {r["reason"] for r in got_rows if (r["log_partition"], r["log_offset"]) in card_keys}
    reasons_fault = {r["reason"] for r in got_rows if (r["log_partition"], r["log_offset"]) not in card_keys}
    assert reasons_card and not (reasons_card & reasons_fault)


def test_dedupe_keeps_one_row_per_record(spark, tables):
    raw = read_rows(f"{tables}/order_log.parquet")
    ids = {(r["log_partition"], r["log_offset"]) for r in raw}
    out = catalog.dedupe_order_log(spark, tables)
    assert out.count() == len(ids)
    assert out.select("log_partition", "log_offset").distinct().count() == len(ids)


# Made-up record bodies for the test, one per rule of the record format.
ODD_VALUES = [
    ('{"orderId":"a","quantity":"3","price":"1.5"}', {"quantity": 3, "price": 1.5}),
    ('{"orderId":"a","quantity":2.9}', {"quantity": 2}),
    ('{"orderId":"a","quantity":-2.9}', {"quantity": -2}),
    ('{"orderId":"a","quantity":3000000000}', None),
    ('{"orderId":"a","quantity":"abc"}', None),
    ('{"orderId":"a","quantity":"2.5"}', None),
    ('{"orderId":"a","quantity":true}', None),
    ('{"orderId":"a","price":"NaN"}', {"price": "nan"}),
    ('{"orderId":"a","price":"12,50"}', None),
    ('{"orderId":"a","price":null,"quantity":null}', {"price": 0.0, "quantity": 0}),
    ('{"orderId":12,"Price":5}', {"orderId": "12", "price": 0.0}),
    ('{"orderId":true}', {"orderId": "true"}),
    ('{"orderId":{"x":1}}', None),
    ('{"orderId":["x"]}', None),
    ('{"timestamp":"2024-01-02T03:04"}', {"timestamp": dt.datetime(2024, 1, 2, 3, 4)}),
    ('{"timestamp":"2024-01-02T03:04:05.123456789"}', {"timestamp": dt.datetime(2024, 1, 2, 3, 4, 5, 123456)}),
    ('{"timestamp":"2024-01-02T03:04:05.5Z"}', {"timestamp": dt.datetime(2024, 1, 2, 3, 4, 5, 500000)}),
    ('{"timestamp":[2024,1,2,3,4,5]}', {"timestamp": dt.datetime(2024, 1, 2, 3, 4, 5)}),
    ('{"timestamp":"2024-01-02T03:04:05+02:00"}', None),
    ('{"timestamp":"2024-01-02"}', None),
    ('{"timestamp":"2024-01-02 03:04:05"}', None),
    ('{"timestamp":"2024-02-30T03:04:05"}', None),
    ('{"timestamp":"2024-01-02T24:00:00"}', None),
    ('{"timestamp":"2024-01-02T03:04:60"}', None),
    ("{'orderId':'a'}", None),
    ('{"orderId":"a"', None),
    ("[1,2]", None),
    ('"text"', None),
    ("null", None),
    ("", None),
    ("   ", None),
    (None, None),
    (' {"orderId":" a "}\n', {"orderId": " a "}),
    ('{"orderId":"a","extra":{"nested":[1,{"b":2}]}}', {"orderId": "a"}),
]


def test_field_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(ODD_VALUES)], "i int, record_value string")
    rows = {r["i"]: r.asDict() for r in decode_records(df, ORDER_FIELDS).collect()}
    for i, (value, expected) in enumerate(ODD_VALUES):
        row = rows[i]
        rec, _ = model.try_decode(value, model.ORDER_FIELDS)
        if expected is None:
            assert row["decode_fault"] is not None, value
            assert rec is None, value
            continue
        assert row["decode_fault"] is None, (value, row)
        for name, want in expected.items():
            got = row[name]
            if want == "nan":
                assert got != got, value
            else:
                assert got == want, (value, name, got, want)
        assert rec is not None, value


def test_purchase_fields_decode(spark):
    # Made-up purchase for the test.
    body = (
        '{"purchaseId":"p-1","firstName":"Sam","lastName":"Doe","customerId":"c-9",'
        '"creditCardNumber":"1111-2222-3333-4444","itemPurchased":"lamp","department":"home",'
        '"employeeId":null,"quantity":2,"price":75.5,"purchaseDate":"2024-01-02T03:04:05",'
        '"zipCode":501,"storeId":"s-1"}'
    )
    df = spark.createDataFrame([(body,)], "record_value string")
    row = decode_records(df, PURCHASE_FIELDS).collect()[0].asDict()
    assert row["decode_fault"] is None
    assert row["zipCode"] == "501" and row["employeeId"] is None and row["price"] == 75.5


def test_text_around_and_inside_records(spark):
    # deliberately broken records, made up for the test
    cases = [
        ('{"orderId":"a"}', True),
        (' {"orderId":"a"} \n', True),
        ('{"orderId":"a}b","x":{"y":1}}', True),
        ('{"orderId":"a"} trailing', False),
        ('{"orderId":"a"}{"orderId":"b"}', False),
        ('{"orderId":"a"},{"orderId":"b"}', False),
        ('{"orderId":"a"}]', False),
        ('{"orderId":"a"}] x', False),
        ('{"orderId":"a"},0]', False),
        ('{"orderId":"a"},{"orderId":"b"}]', False),
        ('{"orderId":"a","x":[{"y":[1]}]}', True),
        ('{"productName":{"x":1,"x":2}}', False),
        ('{"timestamp":"2025-01-01T10:00:00\\n"}', False),
        ('{"timestamp":"2025-01-01T10:00:00"}', True),
        ('{"quantity":"3\\n"}', False),
        ('{"price":"3.5\\n"}', False),
    ]
    rows = decode_records(spark.createDataFrame(cases, "record_value string, ok boolean"), ORDER_FIELDS).collect()
    assert len(rows) == len(cases)
    assert [r for r in rows if (r["decode_fault"] is None) != r["ok"]] == []
    assert all(r[name] is None for r in rows if not r["ok"] for name, _ in ORDER_FIELDS)
