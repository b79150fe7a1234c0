"""Edge cases of each rule, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import random

import model
import pytest
from helpers import as_set, spark_rows
from pyspark.sql import functions as F

from shopstream.functions.formatting import java_local_datetime_text, two_decimals
from shopstream.functions.intmath import saturating_int, wrap_int32
from shopstream.operators.alerts import above_threshold, line_total
from shopstream.operators.joins import lookup_join
from shopstream.operators.masking import mask_card, mask_cards
from shopstream.operators.rewards import add_points, loyalty_id
from shopstream.operators.running import running_totals
from shopstream.plans import catalog, jobs, processors
from shopstream.plans.catalog import merged_balances

MASKS = [
    ("1-2-3-\n", "xxxx-xxxx-xxxx-\n"),
    ("1111-2222-3333-4444", "xxxx-xxxx-xxxx-4444"),
    ("1111222233334444", "xxxx"),
    ("1111 2222 3333 4444", "xxxx"),
    ("1-2-3", "xxxx"),
    ("1-2-3-", "xxxx"),
    ("1-2-3--5", "xxxx-xxxx-xxxx-"),
    ("1-2-3-4-5", "xxxx-xxxx-xxxx-4"),
    ("---4", "xxxx-xxxx-xxxx-4"),
    ("a-b-c-123456789", "xxxx-xxxx-xxxx-123456789"),
    ("---", "xxxx"),
    ("", "xxxx"),
    ("xxxx-xxxx-xxxx-4444", "xxxx-xxxx-xxxx-4444"),
]


def test_mask_table(spark):
    df = spark.createDataFrame(MASKS, "card string, want string")
    rows = df.select("want", mask_card(F.col("card")).alias("got"), mask_card(mask_card(F.col("card"))).alias("twice"))
    for r in rows.collect():
        assert r["got"] == r["want"]
        # Masking is idempotent except when the fourth group is empty: the mask
        # then ends in a dash, which the split drops on a second pass.
        assert r["twice"] == (r["want"] if not r["want"].endswith("-") else "xxxx")
    assert all(model.mask(c) == w for c, w in MASKS)


# quantity, price, alert?, total text, points
TOTALS = [
    (2, 75.5, True, "151.00", 151),
    (2, 50.0, False, "100.00", 100),
    (1, 100.001, True, "100.00", 100),
    (1, 100.125, True, "100.13", 100),
    (1, 100.005, True, "100.01", 100),
    (100, 1.15, True, "115.00", 114),
    (0, 500.0, False, "0.00", 0),
    (-1, 7.9, False, "-7.90", -7),
    (-2, -60.0, True, "120.00", 120),
    (3, 1e9, True, "3000000000.00", 2147483647),
    (-3, 1e9, False, "-3000000000.00", -2147483648),
    (1, float("nan"), False, "NaN", 0),
    (1, float("inf"), True, "Infinity", 2147483647),
]


def test_threshold_text_and_points(spark):
    df = spark.createDataFrame([(q, p) for q, p, *_ in TOTALS], "quantity int, price double")
    total = line_total(F.col("quantity"), F.col("price"))
    got = df.select(
        above_threshold(total, 100.0).alias("alert"), two_decimals(total).alias("text"),
        saturating_int(total).alias("points"),
    ).collect()
    for row, (q, p, alert, text, points) in zip(got, TOTALS):
        assert (row["alert"], row["text"], row["points"]) == (alert, text, points), (q, p)
        t = model.total(q, p)
        assert model.above(t) == alert and model.points(t) == points


def test_null_total_earns_nothing(spark):
    row = spark.range(1).select(saturating_int(F.lit(None).cast("double")).alias("p")).first()
    assert row["p"] == 0


def test_loyalty_id_and_carry_forward(spark):
    df = spark.createDataFrame(
        [("Doe", "Sam", 151, 49), (None, "Sam", 151, None), (None, None, 1, 2147483647), ("Doe", "Sam", 5, -10)],
        "last string, first string, total int, previous int",
    )
    got = df.select(loyalty_id(F.col("last"), F.col("first")).alias("id"),
                    add_points(F.col("total"), F.col("previous")).alias("t")).collect()
    assert [(r["id"], r["t"]) for r in got] == [
        ("Doe,Sam", 200), ("null,Sam", 151), ("null,null", -2147483648), ("Doe,Sam", -5)
    ]
    assert spark.range(1).select(wrap_int32(F.lit(4294967296 + 7)).alias("w")).first()["w"] == 7


def _rewards_frame(spark, rows):
    return spark.createDataFrame(
        rows, "log_partition int, log_offset bigint, log_time timestamp, customerId string, "
              "currentRewardPoints int, totalRewardPoints int",
    )


def test_running_totals_hot_customer_many_chunks(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        customer = "Hot,One" if i % 3 else f"Cold,{i % 17}"
        points = rng.choice([10, 20, 5, 2147483647, -2147483648, 0, -7])
        rows.append((i % 4, i, base + dt.timedelta(seconds=rng.randint(0, 36000)), customer, points, points))
    got = {(r["log_partition"], r["log_offset"]): r["totalRewardPoints"]
           for r in running_totals(_rewards_frame(spark, rows), chunk_seconds=60).collect()}
    acc = {}
    for p, o, t, c, pts, _ in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        acc[c] = model.wrap32(acc.get(c, 0) + pts)
        assert got[(p, o)] == acc[c]


def test_running_totals_example(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(0, 1, t, "Doe,Sam", 10, 10), (0, 2, t + dt.timedelta(days=3), "Doe,Sam", 20, 20),
            (1, 1, t + dt.timedelta(days=9), "Doe,Sam", 5, 5)]
    got = sorted((r["log_time"], r["totalRewardPoints"]) for r in running_totals(_rewards_frame(spark, rows)).collect())
    assert [v for _, v in got] == [10, 30, 35]


def test_salted_lookup_join_equals_broadcast(spark):
    large = spark.createDataFrame([(i, i, "hot" if i % 2 else f"k{i % 5}") for i in range(400)],
                                  "log_partition int, log_offset bigint, customerId string")
    lookup = spark.createDataFrame([("hot", 1), ("k0", 2), ("k2", None)], "customerId string, previousTotalPoints int")
    rows_b = lookup_join(large, lookup, "customerId", ["log_partition", "log_offset"]).collect()
    rows_s = lookup_join(large, lookup, "customerId", ["log_partition", "log_offset"], max_broadcast_rows=0,
                         salts=8).collect()
    def key(r):
        return r["log_offset"], r["customerId"], r["previousTotalPoints"]

    assert sorted(map(key, rows_b)) == sorted(map(key, rows_s))
    assert len(rows_s) == 400


def test_merge_balances_wraps_and_keeps_old_rows(spark):
    balances = spark.createDataFrame(
        [("A,a", 2147483600, dt.datetime(2024, 1, 1)), ("B,b", None, dt.datetime(2024, 2, 1)),
         ("C,c", 5, dt.datetime(2024, 3, 1))],
        "customerId string, previousTotalPoints int, updatedAt timestamp",
    )
    rewards = spark.createDataFrame(
        [("A,a", 100, dt.datetime(2025, 1, 1)), ("A,a", 1, dt.datetime(2025, 1, 3)),
         ("B,b", 7, dt.datetime(2025, 1, 2)), ("D,d", 9, dt.datetime(2025, 1, 4))],
        "customerId string, currentRewardPoints int, log_time timestamp",
    )
    got = {r["customerId"]: (r["previousTotalPoints"], r["updatedAt"]) for r in merged_balances(balances, rewards).collect()}
    assert got == {
        "A,a": (model.wrap32(2147483600 + 101), dt.datetime(2025, 1, 3)),
        "B,b": (7, dt.datetime(2025, 1, 2)),
        "C,c": (5, dt.datetime(2024, 3, 1)),
        "D,d": (9, dt.datetime(2025, 1, 4)),
    }


def test_one_purchase_end_to_end(spark):
    # made-up purchase for the test
    value = ('{"purchaseId":"p-1","firstName":"Sam","lastName":"Doe","customerId":"c-9",'
             '"creditCardNumber":"1111-2222-3333-4444","itemPurchased":"lamp","department":"home",'
             '"employeeId":null,"quantity":2,"price":75.5,"purchaseDate":"2024-01-02T03:04:05",'
             '"zipCode":"01234","storeId":"s-1"}')
    log = spark.createDataFrame([(0, 0, dt.datetime(2025, 1, 1), "p-1", value), (0, 0, dt.datetime(2025, 1, 1), "p-1", value)],
                                "log_partition int, log_offset bigint, log_time timestamp, record_key string, record_value string")
    rows = {r["output_topic"]: r for r in processors.purchase_fanout(processors.masked_purchases(log)).collect()}
    assert set(rows) == {"purchase-masked-topic", "reward-accumulator-output", "alerts-output"}
    assert all(r["record_key"] == "p-1" for r in rows.values())
    masked = json.loads(rows["purchase-masked-topic"]["value"])
    assert masked == {**json.loads(value), "creditCardNumber": "xxxx-xxxx-xxxx-4444"}
    assert list(masked) == list(json.loads(value))
    reward = json.loads(rows["reward-accumulator-output"]["value"])
    assert reward == {"rewardId": None, "customerId": "Doe,Sam", "purchaseTotal": 151.0, "totalRewardPoints": 151,
                      "currentRewardPoints": 151, "daysFromLastPurchase": 0}
    alert = json.loads(rows["alerts-output"]["value"])
    assert alert["message"] == "Purchase c-9 total 151.00 exceeds threshold 100.00"
    assert alert["severity"] == "HIGH_VALUE" and alert["source"] == "purchase-stream-processor"


def test_null_card_fails_in_fail_mode(spark):
    # made-up purchase without a card, for the test
    log = spark.createDataFrame([(0, 0, dt.datetime(2025, 1, 1), "k", '{"purchaseId":"p","quantity":1}')],
                                "log_partition int, log_offset bigint, log_time timestamp, record_key string, record_value string")
    with pytest.raises(Exception, match="Credit Card can't be null"):
        mask_cards(processors.orders(log).withColumn("creditCardNumber", F.lit(None).cast("string")),
                   on_error="fail").collect()
    assert processors.masked_purchases(log).count() == 0
    assert processors.purchase_rejects(log).first()["reason"] == "null card"


def test_local_datetime_text(spark):
    cases = [(dt.datetime(2024, 1, 2, 3, 4), "2024-01-02T03:04"), (dt.datetime(2024, 1, 2, 3, 4, 5), "2024-01-02T03:04:05"),
             (dt.datetime(2024, 1, 2, 3, 4, 0, 500000), "2024-01-02T03:04:00.500"),
             (dt.datetime(2024, 1, 2, 3, 4, 5, 123456), "2024-01-02T03:04:05.123456"), (None, "null")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "ts timestamp_ntz")
    assert [r[0] for r in df.select(java_local_datetime_text(F.col("ts"))).collect()] == [w for _, w in cases]


def test_local_datetime_text_ignores_session_time_zone(spark):
    # 02:33 on 2025-03-09 does not exist in New York (clocks jump to 03:00).
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 33, 12, 627685),)], "ts timestamp_ntz")
        assert df.select(java_local_datetime_text(F.col("ts"))).first()[0] == "2025-03-09T02:33:12.627685"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ingest_publishes_each_request_once(spark, tmp_path):
    # made-up request bodies for the test
    bodies = [(1, '{"orderId":"a","quantity":1,"price":2.0}'), (2, "not json"), (3, '{"orderId":null}')]
    submissions = spark.createDataFrame(bodies, "request_seq long, body string").selectExpr(
        "request_seq", "timestamp'2025-01-01 00:00:00' AS received_at", "body"
    )
    folders = jobs.JobFolders(str(tmp_path))
    first = as_set(spark_rows(jobs.order_ingest(spark, submissions, folders)), ["request_seq", "record_key"])
    again = spark_rows(jobs.order_ingest(spark, submissions, folders))
    assert len(again) == 2 and as_set(again, ["request_seq", "record_key"]) == first
    assert spark.read.parquet(folders.quarantine("order-submissions")).count() == 1


def test_only_fields_in_use_are_shuffled(spark, data_root):
    plan = catalog.reward_points(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan
    exchanged = [line for line in plan.splitlines() if "HashAggregate(keys=" in line]
    assert exchanged and not any("creditCardNumber" in line or "record_value" in line for line in exchanged)
