"""Batch jobs: the processors and the ingest over whole tables.

A job writes each output once and reads it back for everything downstream.
Alert ids and times are drawn at random and from the clock, so recomputing an
alert plan would give different alerts; written tables also cut the lineage,
so a lost executor costs a re-read of Parquet, not a re-run of the job.
Rejected records go to a quarantine folder by key and reason, never with the
payload, instead of stopping the job.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import (
    ALERTS_OUTPUT,
    DEFAULT_THRESHOLD,
    MASKED_PURCHASES_OUTPUT,
    ORDERS_INPUT,
    PURCHASE_INPUT,
    REWARDS_OUTPUT,
)
from shopstream.operators import alerts as alert_ops
from shopstream.operators import audit
from shopstream.operators.decode import BLANK_VALUE, MALFORMED, NOT_OBJECT, NULL_RECORD, NULL_VALUE, accepted, rejected
from shopstream.operators import ingest as ingest_ops
from shopstream.operators.encode import order_json, purchase_json
from shopstream.operators.masking import NULL_CARD_REASON
from shopstream.plans import processors
from shopstream.sources.topics import append_topic, publish_frame


@dataclass(frozen=True)
class JobFolders:
    """Folders of one job run: topics, quarantine, text logs and staging."""

    root: str

    @property
    def topics(self) -> str:
        """All topics together: a table partitioned by ``topic``."""
        return f"{self.root}/topics"

    def topic(self, name: str) -> str:
        return f"{self.topics}/topic={name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def log(self, name: str) -> str:
        return f"{self.root}/logs/{name}"

    def staged(self, name: str) -> str:
        return f"{self.root}/staged/{name}"


OUTPUT_TOPICS = [ALERTS_OUTPUT, MASKED_PURCHASES_OUTPUT, REWARDS_OUTPUT]
OUTPUT_DDL = (
    "log_partition int, log_offset bigint, record_key string, value string, source string, input_topic string, topic string"
)
#: The staged tables of decoded records, by input topic.
DECODED = {ORDERS_INPUT: "decoded-orders", PURCHASE_INPUT: "decoded-purchases"}


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a table once and continue from the written copy."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Append log lines (a single ``line`` column) as text."""
    lines.select("line").write.mode("append").text(path)


def write_alerts(alert_rows: DataFrame, folders: JobFolders, extra: list[str] | None = None) -> None:
    """Append alerts to the alerts topic, keyed by the triggering record's key,
    and log an emitted-alert line per alert."""
    append_topic(processors.alert_envelopes(alert_rows, extra), folders.topic(ALERTS_OUTPUT))
    write_lines(alert_rows.select(audit.emitted_alert_line().alias("line")), folders.log("emitted-alerts"))


def order_alert_job(
    spark: SparkSession, log: DataFrame, folders: JobFolders, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """The order processor over a whole topic.

    The topic is decoded once into a written table. From it, undecodable
    records go to the quarantine, each decoded order is logged, and alerts are
    written to the alerts topic and logged. Returns the alerts with their
    source records."""
    decoded = stage(processors.decoded_orders(log), folders.staged(DECODED[ORDERS_INPUT]))
    rejected(decoded, processors.RECORD).write.parquet(folders.quarantine(ORDERS_INPUT))
    orders = accepted(decoded)
    write_lines(orders.select(audit.received_order_line().alias("line")), folders.log("received-orders"))
    hv = alert_ops.high_value(orders, threshold).select(*processors.RECORD, "orderId", "total")
    alerts = stage(hv.select(*processors.RECORD, *alert_ops.order_alert_columns(threshold)),
                   folders.staged("order-alerts"))
    write_alerts(alerts, folders)
    return alerts


def purchase_fanout_job(
    spark: SparkSession, log: DataFrame, folders: JobFolders, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """The purchase processor over a whole topic.

    The topic is decoded once, cards masked before anything is written, into
    a written table. Undecodable and null-card records go to the quarantine by
    key and reason. Every masked purchase goes to the masked topic and earns a
    reward; high-value ones alert. Returns one row per written record with its
    ``output_topic``."""
    decoded = stage(processors.decoded_masked_purchases(log), folders.staged(DECODED[PURCHASE_INPUT]))
    masked, quarantine = processors.split_purchases(decoded)
    quarantine.write.parquet(folders.quarantine(PURCHASE_INPUT))
    write_lines(audit.masked_purchase_log(masked), folders.log("masked-purchases"))
    alert_source = F.when(F.col("output_topic") == ALERTS_OUTPUT, alert_ops.PURCHASE_ALERT_SOURCE)
    rows = processors.purchase_fanout(masked, threshold).withColumns({"source": alert_source, "input_topic": F.lit(PURCHASE_INPUT)})
    rows.withColumnRenamed("output_topic", "topic").write.mode("append").partitionBy("topic").parquet(folders.topics)
    outputs = written_records(spark, folders, PURCHASE_INPUT)
    alert_rows = outputs.filter(F.col("output_topic") == ALERTS_OUTPUT).select(
        "record_key", F.from_json("value", "alertId string, severity string, message string, source string").alias("a")
    )
    write_lines(alert_rows.select("record_key", "a.*").select(audit.emitted_alert_line().alias("line")),
                folders.log("emitted-alerts"))
    return outputs


def written_records(spark: SparkSession, folders: JobFolders, input_topic: str) -> DataFrame:
    """What the jobs run in these folders have put out for the records of an input topic."""
    rows = spark.read.schema(OUTPUT_DDL).parquet(folders.topics)
    rows = rows.where(F.col("topic").isin(OUTPUT_TOPICS)).where(F.col("input_topic") == input_topic)
    return rows.select(F.col("topic").alias("output_topic"), *processors.RECORD, "value")


#: Reasons for setting a record aside, as the processors' metrics count them.
QUARANTINE_KINDS = {NULL_VALUE: "no_value", BLANK_VALUE: "no_value", NULL_RECORD: "no_value",
                    MALFORMED: "not_an_object", NOT_OBJECT: "not_an_object", NULL_CARD_REASON: "no_card"}
METRICS_DDL = "input_topic string, metric string, detail string, records bigint"


def job_metrics(log: DataFrame, folders: JobFolders, input_topic: str) -> DataFrame:
    """What became of the records of ``log`` in the job that ran in these folders.

    Everything is counted in what the job has written, since counters kept by running
    tasks count records twice when a task is repeated. Counts that are 0 are listed too."""
    spark, purchases = log.sparkSession, input_topic == PURCHASE_INPUT
    reasons = spark.read.parquet(folders.quarantine(input_topic)).groupBy("reason").count()
    aside = dict.fromkeys(["no_value", "not_an_object", "bad_field", *["no_card"] * purchases], 0)
    for row in reasons.collect():
        aside[QUARANTINE_KINDS.get(row["reason"], "bad_field")] += row["count"]
    written = dict.fromkeys(OUTPUT_TOPICS if purchases else [ALERTS_OUTPUT], 0)
    written |= {r["output_topic"]: r["count"] for r in written_records(spark, folders, input_topic).groupBy("output_topic").count().collect()}
    read, decoded = log.count(), spark.read.parquet(folders.staged(DECODED[input_topic])).count()
    counts = [
        ("read", "all", read), ("copies_dropped", "all", read - decoded),
        *[("quarantined", k, n) for k, n in aside.items()], *[("written", k, n) for k, n in written.items()],
    ]
    return spark.createDataFrame([(input_topic, *c) for c in counts], METRICS_DDL)


def new_requests(rows: DataFrame, folder: str) -> DataFrame:
    """The rows whose ``request_seq`` is not in the folder yet, from an earlier run or attempt."""
    try:
        seen = rows.sparkSession.read.parquet(folder).select("request_seq")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows
    return rows.join(seen, on="request_seq", how="left_anti")


def _publish(normalized: DataFrame, key_col: str, value, topic_folder: str) -> DataFrame:
    """Append normalized records to an input topic folder, once per request."""
    records = normalized.select("request_seq", F.col(key_col).alias("record_key"), value.alias("record_value"))
    frame = publish_frame(
        new_requests(records, topic_folder), F.col("record_key"), F.col("record_value"), F.col("request_seq"), ["request_seq"]
    )
    append_topic(frame, topic_folder)
    return normalized.sparkSession.read.parquet(topic_folder)


def _ingest(submissions: DataFrame, folders: JobFolders, name: str, normalize, rejects, key_col: str, value, topic: str):
    """Set refused bodies aside and publish the others, each once however often
    the job runs on the same folders. Every attempt stages its records, whose
    generated ids are drawn once, under a name of its own."""
    refused = folders.quarantine(f"{name}-submissions")
    new_requests(rejects(submissions), refused).write.mode("append").parquet(refused)
    normalized = stage(normalize(submissions), folders.staged(f"normalized-{name}s-{uuid.uuid4().hex[:12]}"))
    return _publish(normalized, key_col, value, folders.topic(topic))


def order_ingest(spark: SparkSession, submissions: DataFrame, folders: JobFolders) -> DataFrame:
    """Publish submitted orders to the order topic; refused bodies go to the
    reject folder with a reason. Returns the order topic. Safe to run again."""
    normalize, rejects = ingest_ops.normalize_orders, ingest_ops.order_submission_rejects
    return _ingest(submissions, folders, "order", normalize, rejects, "orderId", order_json(), ORDERS_INPUT)


def purchase_ingest(spark: SparkSession, submissions: DataFrame, folders: JobFolders) -> DataFrame:
    """Publish submitted purchases, cards unmasked, to the purchase topic;
    refused bodies go to the reject folder. Returns the purchase topic. Safe to run again."""
    normalize, rejects = ingest_ops.normalize_purchases, ingest_ops.purchase_submission_rejects
    return _ingest(submissions, folders, "purchase", normalize, rejects, "purchaseId", purchase_json(), PURCHASE_INPUT)
