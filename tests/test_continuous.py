"""All parts running side by side give the same as the batch jobs, whenever input arrives."""

from __future__ import annotations

import json
import os

import pytest
from helpers import as_set, spark_rows
from pyspark.sql import functions as F

from shopstream.config import ProcessorSettings
from shopstream.plans import catalog as batch
from shopstream.schemas import SUBMISSIONS_DDL
from shopstream.sources.tables import read_table, stream_folder
from shopstream.streaming import catalog as streams
from shopstream.streaming import continuous

GENERATED = {"alertId", "timestamp", "purchaseDate", "purchaseId", "message"}


def by_request(rows) -> dict:
    """Output records without what is generated anew in every run."""
    found = []
    for r in rows:
        value = {k: v for k, v in json.loads(r["value"]).items() if k not in GENERATED}
        found.append({**r, "value": json.dumps(value, sort_keys=True)})
    return as_set(found, ["output_topic", "request_seq", "value"])


def expected_outputs(spark, tables) -> list[dict]:
    alerts = spark_rows(batch.order_end_to_end(spark, tables))
    orders = [
        {"output_topic": "alerts-output", "request_seq": a["request_seq"], "value": json.dumps({k: a[k] for k in ("severity", "source")})}
        for a in alerts
    ]
    return orders + spark_rows(batch.purchase_end_to_end(spark, tables))


@pytest.mark.parametrize("folder", ["odd"])
def test_input_arriving_while_running_and_after_a_stop(spark, data_root, tmp_path, folder):
    tables = os.path.join(data_root, folder)
    settings = ProcessorSettings(f"{tmp_path}/topics", f"{tmp_path}/checkpoints", trigger_interval="0 seconds")
    tables_of = {name: read_table(spark, tables, name) for name in ("order_submissions", "purchase_submissions")}

    def land(delivery: int) -> None:
        """Every third request, and copies of some that came before."""
        for name, table in tables_of.items():
            part = F.pmod("request_seq", F.lit(3))
            again = (part < delivery) & (F.pmod("request_seq", F.lit(5)) == 0)
            table.where((part == delivery) | again).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    def start():
        return continuous.start_all(*[stream_folder(spark, f"{tmp_path}/{name}", SUBMISSIONS_DDL) for name in tables_of], settings)

    land(0)
    running = start()
    continuous.process_available(running[:3])
    land(1)
    continuous.run_to_end(running)
    first = spark_rows(streams.continuous_outputs(spark, settings))
    assert first and not any(q.isActive for q in running)

    land(2)
    continuous.run_to_end(start())
    rows = spark_rows(streams.continuous_outputs(spark, settings))
    assert by_request(rows) == by_request(expected_outputs(spark, tables))
    # What was put out before the stop stands as it was, generated ids and times included.
    columns = ["input_topic", "output_topic", "request_seq", "record_key", "value"]
    assert as_set(first, columns).items() <= as_set(rows, columns).items()
    keys = {}
    for r in rows:
        assert keys.setdefault((r["input_topic"], r["request_seq"]), r["record_key"]) == r["record_key"]

    def lines(kind: str) -> list[str]:
        return [r["value"] for r in spark.read.text(f"{settings.topic('log')}/kind={kind}").collect()]

    alerts = [r for r in rows if r["output_topic"] == "alerts-output"]
    listened = spark.read.parquet(settings.topic("alert-listener")).select("alertId").collect()
    assert sorted(r["alertId"] for r in listened) == sorted(json.loads(a["value"])["alertId"] for a in alerts)
    assert sum(x.startswith("Emitting alert: ") for x in lines("emitted-alert")) == len(alerts)
    topic = spark.read.parquet(settings.topic("orders-input"))
    assert sum(x.startswith("Received order: ") for x in lines("received-order")) == topic.count()
    masked = [r for r in rows if r["output_topic"] == "purchase-masked-topic"]
    assert sum(x.startswith("Masked purchase: ") for x in lines("masked-purchase")) == len(masked)

    refused = spark.read.parquet(settings.topic("refused-submissions"))
    assert set(refused.columns) == {"request_seq", "received_at", "reason", "input_topic"}
    want = batch.order_submission_rejects(spark, tables).count() + batch.purchase_submission_rejects(spark, tables).count()
    assert refused.count() == want
    quarantined = spark.read.parquet(settings.topic("quarantine"))
    published = spark.read.parquet(settings.topic("purchase-input")).count()
    assert quarantined.where("reason = 'null card'").count() == published - len(masked) > 0
