"""Masking, alerts and rewards over whole tables against the plain-Python model."""

from __future__ import annotations

import json
import math
import re
import uuid

import model
from helpers import diff, read_rows, spark_rows

from shopstream.plans import catalog


def decoded(tables, name, fields):
    out = {}
    for r in read_rows(f"{tables}/{name}.parquet"):
        rec, _ = model.try_decode(r["record_value"], fields)
        if rec is not None:
            out[(r["log_partition"], r["log_offset"])] = {**r, **rec}
    return list(out.values())


def masked_rows(tables):
    rows = decoded(tables, "purchase_log", model.PURCHASE_FIELDS)
    return [{**r, "creditCardNumber": model.mask(r["creditCardNumber"])} for r in rows if r["creditCardNumber"] is not None]


def is_uuid4(text):
    return uuid.UUID(text).version == 4 and text == text.lower() and len(text) == 36


def test_mask_cards(spark, tables):
    want = masked_rows(tables)
    got = spark_rows(catalog.mask_cards(spark, tables))
    cols = ["log_partition", "log_offset", "record_key", "purchaseId", "creditCardNumber", "quantity", "price"]
    assert diff(got, want, cols) == "missing=[]\nextra=[]"
    for r in got:  # no card keeps more than one group of digits
        assert len(re.findall(r"[0-9]+", r["creditCardNumber"])) <= 1


def test_require_card(spark, tables):
    rows = decoded(tables, "purchase_log", model.PURCHASE_FIELDS)
    want = [r for r in rows if r["creditCardNumber"] is None]
    got = spark_rows(catalog.require_card(spark, tables))
    assert diff(got, want, ["log_partition", "log_offset", "record_key"]) == "missing=[]\nextra=[]"
    assert {r["error"] for r in got} <= {"Credit Card can't be null"}
    assert len(got) + len(masked_rows(tables)) == len(rows)


def test_order_alerts(spark, tables):
    orders = decoded(tables, "order_log", model.ORDER_FIELDS)
    want = []
    for r in orders:
        t = model.total(r["quantity"], r["price"])
        if model.above(t):
            msg = f"Order {model.text_or_null(r['orderId'])} total {model.two_decimals(t)} exceeds threshold 100.00"
            want.append({**r, "message": msg})
    got = spark_rows(catalog.order_alerts(spark, tables))
    cols = ["log_partition", "log_offset", "record_key", "message"]
    assert diff(got, want, cols) == "missing=[]\nextra=[]"
    assert all(r["severity"] == "HIGH_VALUE" and r["source"] == "order-stream-processor" for r in got)
    assert all(is_uuid4(r["alertId"]) for r in got)
    assert len({r["alertId"] for r in got}) == len(got)


def test_all_alerts(spark, tables):
    masked = masked_rows(tables)
    want = []
    for r in masked:
        t = model.total(r["quantity"], r["price"])
        if model.above(t):
            msg = f"Purchase {model.text_or_null(r['customerId'])} total {model.two_decimals(t)} exceeds threshold 100.00"
            want.append({**r, "message": msg, "source": "purchase-stream-processor"})
    for r in decoded(tables, "order_log", model.ORDER_FIELDS):
        t = model.total(r["quantity"], r["price"])
        if model.above(t):
            msg = f"Order {model.text_or_null(r['orderId'])} total {model.two_decimals(t)} exceeds threshold 100.00"
            want.append({**r, "message": msg, "source": "order-stream-processor"})
    got = spark_rows(catalog.all_alerts(spark, tables))
    cols = ["source", "log_partition", "log_offset", "record_key", "message"]
    assert diff(got, want, cols) == "missing=[]\nextra=[]"
    assert len({r["alertId"] for r in got}) == len(got)


def test_line_totals_and_points(spark, tables):
    rows = decoded(tables, "purchase_log", model.PURCHASE_FIELDS)
    want = [{**r, "purchaseTotal": model.total(r["quantity"], r["price"]),
             "points": model.points(model.total(r["quantity"], r["price"]))} for r in rows]
    got = spark_rows(catalog.reward_points(spark, tables))
    assert diff(got, want, ["log_partition", "log_offset", "purchaseTotal", "points"]) == "missing=[]\nextra=[]"
    ids = spark_rows(catalog.reward_customer_id(spark, tables))
    want_ids = [{**r, "loyaltyId": model.loyalty_id(r["lastName"], r["firstName"])} for r in rows]
    assert diff(ids, want_ids, ["log_partition", "log_offset", "loyaltyId"]) == "missing=[]\nextra=[]"


def rewards(tables):
    out = []
    for r in masked_rows(tables):
        t = model.total(r["quantity"], r["price"])
        p = model.points(t)
        out.append({**r, "customerId": model.loyalty_id(r["lastName"], r["firstName"]), "purchaseTotal": t,
                    "totalRewardPoints": p, "currentRewardPoints": p})
    return out


def test_running_reward_points_brute_force(spark, tables):
    want = rewards(tables)
    by_customer = {}
    for r in sorted(want, key=lambda r: (r["log_time"], r["log_partition"], r["log_offset"])):
        acc = by_customer.get(r["customerId"], 0)
        acc = model.wrap32(acc + r["currentRewardPoints"])
        by_customer[r["customerId"]] = acc
        r["totalRewardPoints"] = acc
    got = spark_rows(catalog.running_reward_points(spark, tables))
    cols = ["log_partition", "log_offset", "customerId", "totalRewardPoints", "currentRewardPoints"]
    assert diff(got, want, cols) == "missing=[]\nextra=[]"


def test_add_previous_points(spark, tables):
    balances = {r["customerId"]: r["previousTotalPoints"] for r in read_rows(f"{tables}/reward_balances.parquet")}
    want = [{**r, "totalRewardPoints": model.wrap32(r["currentRewardPoints"] + (balances.get(r["customerId"]) or 0))}
            for r in rewards(tables)]
    got = spark_rows(catalog.add_previous_points(spark, tables))
    cols = ["log_partition", "log_offset", "customerId", "totalRewardPoints", "currentRewardPoints"]
    assert diff(got, want, cols) == "missing=[]\nextra=[]"


def test_reward_balance_merge(spark, tables):
    old = {r["customerId"]: r for r in read_rows(f"{tables}/reward_balances.parquet")}
    earned, latest = {}, {}
    for r in rewards(tables):
        c = r["customerId"]
        earned[c] = earned.get(c, 0) + r["currentRewardPoints"]
        latest[c] = max(latest.get(c, r["log_time"]), r["log_time"])
    want = []
    for c in set(old) | set(earned):
        if c in earned:
            prev = (old.get(c) or {}).get("previousTotalPoints") or 0
            want.append({"customerId": c, "previousTotalPoints": model.wrap32(prev + earned[c]),
                         "updatedAt": latest[c].replace(tzinfo=None)})
        else:
            want.append({"customerId": c, "previousTotalPoints": old[c]["previousTotalPoints"],
                         "updatedAt": old[c]["updatedAt"].replace(tzinfo=None)})
    got = spark_rows(catalog.reward_balance_merge(spark, tables))
    assert len(got) == len(want) == len({r["customerId"] for r in got})
    assert diff(got, want, ["customerId", "previousTotalPoints", "updatedAt"]) == "missing=[]\nextra=[]"


def test_sinks_and_round_trip(spark, tables):
    masked = masked_rows(tables)
    got = spark_rows(catalog.masked_purchase_sink(spark, tables))
    assert len(got) == len(masked)
    for r in got:
        value = json.loads(r["value"])
        assert list(value) == [n for n, _ in model.PURCHASE_FIELDS]
        assert model.mask(value["creditCardNumber"]) == value["creditCardNumber"]
    rewards_out = spark_rows(catalog.reward_sink(spark, tables))
    assert len(rewards_out) == len(masked)
    first = json.loads(rewards_out[0]["value"])
    assert list(first) == ["rewardId", "customerId", "purchaseTotal", "totalRewardPoints",
                           "currentRewardPoints", "daysFromLastPurchase"]
    assert first["rewardId"] is None and first["daysFromLastPurchase"] == 0


def test_encode_orders_round_trip(spark, tables):
    orders = decoded(tables, "order_log", model.ORDER_FIELDS)
    got = spark_rows(catalog.encode_orders(spark, tables))
    assert len(got) == len(orders)
    back = []
    for r in got:
        rec = model.decode(r["value"], model.ORDER_FIELDS)
        assert list(json.loads(r["value"])) == [n for n, _ in model.ORDER_FIELDS]
        back.append({**r, **rec})
    cols = ["log_partition", "log_offset", "record_key"] + [n for n, _ in model.ORDER_FIELDS]
    assert diff(back, orders, cols) == "missing=[]\nextra=[]"


def test_masked_purchase_log_lines(spark, tables):
    masked = {(r["log_partition"], r["log_offset"]): r for r in masked_rows(tables)}
    got = spark_rows(catalog.masked_purchase_log(spark, tables))
    assert len(got) == len(masked)
    for r in got:
        m = masked[(r["log_partition"], r["log_offset"])]
        assert r["line"].startswith("Masked purchase: Purchase(purchaseId=")
        assert f"creditCardNumber={m['creditCardNumber']}," in r["line"]
        assert f", price={model.repr_java(m['price'])}, " in r["line"]
        assert f", quantity={m['quantity']}, " in r["line"]


def test_audit_log(spark, tables):
    orders = decoded(tables, "order_log", model.ORDER_FIELDS)
    got = spark_rows(catalog.audit_log(spark, tables))
    received = [r for r in got if r["kind"] == "received_order"]
    assert len(received) == len(orders)
    by_id = {(o["log_partition"], o["log_offset"]): o for o in orders}
    for r in received:
        o = by_id[(r["log_partition"], r["log_offset"])]
        price = "NaN" if math.isnan(o["price"]) else model.two_decimals(o["price"])
        line = (f"Received order: key={model.text_or_null(o['record_key'])}, order=OrderMessage{{orderId='"
                f"{model.text_or_null(o['orderId'])}', product='{model.text_or_null(o['productName'])}', "
                f"quantity={o['quantity']}, price={price}, email='{model.text_or_null(o['customerEmail'])}'}}")
        assert r["line"] == line
