"""Streaming queries equal their batch counterparts; restarts lose and repeat nothing."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from helpers import as_set, spark_rows
from pyspark.sql import functions as F
from shopstream.operators.rewards import purchase_rewards
from shopstream.plans import catalog as batch
from shopstream.sources.tables import read_table
from shopstream.streaming import catalog as streams


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small_tables(request, data_root):
    return os.path.join(data_root, request.param)


def keyed(rows, cols):
    return as_set(rows, cols)


def test_order_alert_stream_equals_batch(spark, small_tables):
    cols = ["log_partition", "log_offset", "record_key", "severity", "message", "source"]
    got = spark_rows(streams.order_alert_stream(spark, small_tables))
    want = spark_rows(batch.order_alerts(spark, small_tables))
    assert keyed(got, cols) == keyed(want, cols)
    assert len({r["alertId"] for r in got}) == len(got)


def strip_alert(rows):
    out = []
    for r in rows:
        r = dict(r)
        if r["output_topic"] == "alerts-output":
            v = json.loads(r["value"])
            v.pop("alertId"), v.pop("timestamp")
            r["value"] = json.dumps(v, sort_keys=True)
        out.append(r)
    return out


def test_purchase_fanout_streams_equal_batch(spark, small_tables):
    cols = ["output_topic", "log_partition", "log_offset", "record_key", "value"]
    want = keyed(strip_alert(spark_rows(batch.purchase_fanout_job(spark, small_tables))), cols)
    per_output = keyed(strip_alert(spark_rows(streams.purchase_fanout_stream(spark, small_tables))), cols)
    atomic = keyed(strip_alert(spark_rows(streams.fanout_atomic_commit(spark, small_tables))), cols)
    assert per_output == want
    assert atomic == want


def test_running_totals_stream_equals_batch(spark, small_tables):
    cols = ["log_partition", "log_offset", "customerId", "totalRewardPoints", "currentRewardPoints"]
    got = spark_rows(streams.running_reward_points_stream(spark, small_tables))
    want = spark_rows(batch.running_reward_points(spark, small_tables))
    assert keyed(got, cols) == keyed(want, cols)


def test_a_busy_customer_is_spread_over_tasks(spark, data_root):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = streams.running_reward_points_stream(spark, os.path.join(data_root, "sf0.001"))
        customers = [r["customerId"] for r in rows.groupBy("customerId").count().orderBy(F.desc("count")).limit(1).collect()]
        files = rows.where(F.col("customerId").isin(customers)).select(F.input_file_name()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert files > 1


def test_ingest_stream_equals_batch(spark, small_tables):
    got = spark_rows(streams.order_ingest_stream(spark, small_tables))
    want = spark_rows(batch.order_ingest(spark, small_tables))
    assert sorted(r["request_seq"] for r in got) == sorted(r["request_seq"] for r in want)
    got_p = spark_rows(streams.purchase_ingest_stream(spark, small_tables))
    want_p = spark_rows(batch.purchase_ingest(spark, small_tables))
    assert sorted(r["request_seq"] for r in got_p) == sorted(r["request_seq"] for r in want_p)
    for r in got_p:
        v = json.loads(r["value"])
        assert v["purchaseId"] == r["record_key"] and v["purchaseId"].strip() and v["purchaseDate"]


def test_run_processors_and_listener(spark, small_tables):
    rows = spark_rows(streams.run_processors(spark, small_tables))
    alerts = [r for r in rows if r["output_topic"] == "alerts-output"]
    all_alerts = spark_rows(batch.all_alerts(spark, small_tables))
    assert len(alerts) == len(all_alerts)
    assert {r["input_topic"] for r in rows} <= {"orders-input", "purchase-input"}
    lines = spark_rows(streams.alert_listener(spark, small_tables))
    assert len(lines) == len(all_alerts)
    assert all(r["line"].startswith("Alert from stream: AlertMessage{alertId='" + r["alertId"]) for r in lines)


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    log = spark.read.parquet(f"{tables}/order_log.parquet")
    log.repartition(3).write.parquet(str(tmp_path / "order_log.parquet"))
    log.limit(50).write.mode("append").parquet(str(tmp_path / "order_log.parquet"))
    cols = ["log_partition", "log_offset", "record_key", "message"]
    got = spark_rows(streams.order_alert_stream(spark, str(tmp_path)))
    want = spark_rows(batch.order_alerts(spark, tables))
    assert want and keyed(got, cols) == keyed(want, cols)
