"""Complete rewards against a plain fold over each customer's purchases."""

from __future__ import annotations

import datetime as dt
import os
import random

from helpers import as_set, spark_rows

from shopstream.operators.running import accumulated_rewards
from shopstream.plans import catalog
from shopstream.sources.tables import read_table

RECORD = ["log_partition", "log_offset"]


def wrapped(n: int) -> int:
    return (n + 2**31) % 2**32 - 2**31


def fold(rewards: list[dict], balances: dict[str, int | None]) -> dict[tuple, tuple]:
    points, last, found = {}, {}, {}
    for r in sorted(rewards, key=lambda r: (r["log_time"], r["log_partition"], r["log_offset"])):
        customer, date = r["customerId"], r["purchaseDate"]
        points[customer] = wrapped(points.get(customer, balances.get(customer) or 0) + r["currentRewardPoints"])
        before = last.get(customer)
        days = (date - before).days if date and before and date > before else 0
        found[r["log_partition"], r["log_offset"]] = points[customer], days
        if date:
            last[customer] = max(date, before or date)
    return found


def results(rows: list[dict]) -> dict[tuple, tuple]:
    return {(r["log_partition"], r["log_offset"]): (r["totalRewardPoints"], r["daysFromLastPurchase"]) for r in rows}


def test_table_equals_the_fold(spark, tables):
    rewards = spark_rows(catalog.purchase_rewards(spark, tables))
    balances = {r["customerId"]: r["previousTotalPoints"] for r in read_table(spark, tables, "reward_balances").collect()}
    complete = catalog.accumulated_rewards(spark, tables)
    rows = spark_rows(complete)
    assert results(rows) == fold(rows, balances) and len(rows) == len(rewards)
    same = [*RECORD, "record_key", "rewardId", "customerId", "purchaseTotal", "currentRewardPoints"]
    assert as_set(rows, same) == as_set(rewards, same)
    # The last total of every customer is the balance after the period.
    last = {r["customerId"]: r["totalRewardPoints"] for r in sorted(rows, key=lambda r: (r["log_time"], r["log_partition"], r["log_offset"]))}
    merged = {r["customerId"]: r["previousTotalPoints"] for r in catalog.reward_balance_merge(spark, tables).collect()}
    assert last.items() <= merged.items()
    topic = os.path.join(os.path.dirname(os.path.dirname(complete.inputFiles()[0])), "../topics/topic=reward-accumulator-output")
    assert spark.read.parquet(topic).count() == len(rows)


def test_a_busy_customer_with_missing_dates(spark):
    """Made-up purchases of few customers, many at the same time and some without a date."""
    pick, start = random.Random(5), dt.datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        log_time = (start + dt.timedelta(seconds=pick.randrange(0, 4000))).replace(tzinfo=dt.timezone.utc)
        date = None if pick.random() < 0.3 else start + dt.timedelta(hours=pick.randrange(-400, 400), microseconds=pick.randrange(3))
        points = pick.choice([0, 5, -7, 2**31 - 1, -(2**31)])
        rows.append((i % 3, i, log_time, pick.choice("aaaaaaab"), date, points, points, 0))
    table = spark.createDataFrame(
        rows,
        "log_partition int, log_offset long, log_time timestamp, customerId string, purchaseDate timestamp_ntz, "
        "currentRewardPoints int, totalRewardPoints int, daysFromLastPurchase int",
    )
    balances = spark.createDataFrame([("a", 2**31 - 5), ("b", None), ("c", 1)], "customerId string, previousTotalPoints int")
    found = accumulated_rewards(table, balances)
    assert found.columns == table.columns
    assert results(spark_rows(found)) == fold(spark_rows(table), {"a": 2**31 - 5})
    assert accumulated_rewards(table.limit(0), balances).count() == 0
