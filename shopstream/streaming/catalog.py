"""Named streaming queries over a folder of retail tables.

Each function streams the tables from their folder (a file stream picks up
every table file present, and later files too), runs its queries with the
``availableNow`` trigger until all input is processed, and returns what the
queries wrote. Progress, state and outputs live in a fresh run folder under
the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import (
    ALERTS_OUTPUT,
    DEFAULT_THRESHOLD,
    MASKED_PURCHASES_OUTPUT,
    ORDERS_INPUT,
    PURCHASE_INPUT,
    REWARDS_OUTPUT,
    ProcessorSettings,
)
from shopstream.operators import ingest as ingest_ops
from shopstream.operators.encode import order_json, purchase_json
from shopstream.operators.rewards import purchase_rewards
from shopstream.plans import catalog as batch
from shopstream.plans import processors
from shopstream.plans.workspace import new_run_folder
from shopstream.sources.tables import (
    ORDER_LOG,
    ORDER_SUBMISSIONS,
    PURCHASE_LOG,
    PURCHASE_SUBMISSIONS,
    REWARD_BALANCES,
    read_table,
    stream_folder,
    stream_table,
)
from shopstream.sources.topics import publish_frame
from shopstream.streaming import continuous
from shopstream.streaming import processors as sp
from shopstream.streaming.balances import read_balances, start_reward_balances
from shopstream.streaming.state import read_running_totals, start_running_totals

BALANCES = "reward-balances"
OUTPUT_DDL = "log_partition int, log_offset bigint, record_key string, input_topic string, value string"
FANOUT_DDL = "log_partition int, log_offset bigint, record_key string, value string, output_topic string"
ALERT_VALUE = "alertId string, severity string, message string, source string, timestamp string"
ALERT_ROW = ["log_partition", "log_offset", "record_key", "alertId", "severity", "message", "source", "timestamp"]


def settings_for(spark: SparkSession, name: str, threshold: float = DEFAULT_THRESHOLD) -> ProcessorSettings:
    run = new_run_folder(spark, name)
    return ProcessorSettings(topics_root=f"{run}/topics", checkpoint_root=f"{run}/checkpoints", threshold=threshold)


def alert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of an alerts topic folder, with their source records."""
    a = F.from_json("value", ALERT_VALUE)
    return (
        spark.read.parquet(folder)
        .select("*", a.alias("a"))
        .select(
            "log_partition", "log_offset", "record_key", "a.alertId", "a.severity", "a.message", "a.source",
            F.col("a.timestamp").cast("timestamp_ntz").alias("timestamp"), "input_topic",
        )
    )


def order_alert_stream(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The order processor as a checkpointed stream over the order topic."""
    settings = settings_for(spark, "order-alert-stream", threshold)
    log = stream_table(spark, tables_dir, ORDER_LOG)
    sp.await_all([
        sp.start_order_alerts(log, settings, sp.AVAILABLE_NOW),
        sp.start_order_rejects(log, settings, sp.AVAILABLE_NOW),
    ])
    return alert_rows(spark, settings.topic(ALERTS_OUTPUT)).select(*ALERT_ROW)


def combined_alert_stream(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Both processors as streams, their alerts through one writer."""
    settings = settings_for(spark, "combined-alert-stream", threshold)
    sp.await_all([sp.start_purchase_decoder(stream_table(spark, tables_dir, PURCHASE_LOG), settings, sp.AVAILABLE_NOW)])
    order_alerts = processors.order_alerts(stream_table(spark, tables_dir, ORDER_LOG), threshold)
    query = sp.start_combined_alerts(order_alerts, sp.decoded_purchases_stream(spark, settings), settings, sp.AVAILABLE_NOW)
    sp.await_all([query])
    return alert_rows(spark, settings.topic(ALERTS_OUTPUT)).select(*ALERT_ROW)


def _fanout_rows(spark: SparkSession, settings: ProcessorSettings) -> DataFrame:
    cols = ["log_partition", "log_offset", "record_key", "value"]
    parts = [
        spark.read.parquet(settings.topic(topic)).select(F.lit(topic).alias("output_topic"), *cols)
        for topic in (MASKED_PURCHASES_OUTPUT, REWARDS_OUTPUT, ALERTS_OUTPUT)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def purchase_fanout_stream(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The purchase processor as streams: one decoder, then one resumable
    stream per output topic reading the decoded purchases."""
    settings = settings_for(spark, "purchase-fanout-stream", threshold)
    log = stream_table(spark, tables_dir, PURCHASE_LOG)
    sp.await_all([sp.start_purchase_decoder(log, settings, sp.AVAILABLE_NOW)])
    sp.await_all(sp.start_purchase_outputs(sp.decoded_purchases_stream(spark, settings), settings, sp.AVAILABLE_NOW))
    return _fanout_rows(spark, settings)


def fanout_atomic_commit(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The purchase processor as one stream committing all three outputs of
    each micro-batch together; returns the committed rows."""
    settings = settings_for(spark, "fanout-atomic-commit", threshold)
    log = stream_table(spark, tables_dir, PURCHASE_LOG)
    sp.await_all([sp.start_atomic_purchase_fanout(log, settings, sp.AVAILABLE_NOW)])
    return spark.read.schema(FANOUT_DDL).parquet(settings.topic("purchase-outputs")).select(
        "output_topic", "log_partition", "log_offset", "record_key", "value"
    )


def _ingest_stream(spark, tables_dir, name, table, normalize, rejects, key_col, value, topic) -> DataFrame:
    settings = settings_for(spark, name)
    submissions = stream_table(spark, tables_dir, table)
    normalized = normalize(submissions)
    frame = publish_frame(
        normalized, F.col(key_col), value, F.col("request_seq"), ["request_seq"]
    )
    sp.await_all([
        sp.append_to_folder(frame, settings.topic(topic), settings.checkpoint("publish"), sp.AVAILABLE_NOW, name),
        sp.append_to_folder(
            rejects(submissions), settings.topic(f"rejected-{topic}"), settings.checkpoint("rejects"),
            sp.AVAILABLE_NOW, f"{name}-rejects",
        ),
    ])
    return spark.read.parquet(settings.topic(topic)).select(
        "request_seq", "record_key", F.col("record_value").alias("value")
    )


def order_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order submissions published continuously to the order topic folder."""
    return _ingest_stream(
        spark, tables_dir, "order-ingest-stream", ORDER_SUBMISSIONS, ingest_ops.normalize_orders,
        ingest_ops.order_submission_rejects, "orderId", order_json(), ORDERS_INPUT,
    )


def purchase_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase submissions published continuously, cards unmasked, to the purchase topic folder."""
    return _ingest_stream(
        spark, tables_dir, "purchase-ingest-stream", PURCHASE_SUBMISSIONS, ingest_ops.normalize_purchases,
        ingest_ops.purchase_submission_rejects, "purchaseId", purchase_json(), PURCHASE_INPUT,
    )


def running_reward_points_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer running loyalty totals, carried from one micro-batch to the next."""
    settings = settings_for(spark, "running-reward-points-stream")
    log = stream_table(spark, tables_dir, PURCHASE_LOG)
    rewards = purchase_rewards(processors.masked_purchases(log))
    folder = settings.topic(REWARDS_OUTPUT)
    sp.await_all([start_running_totals(rewards, folder, settings.checkpoint("running-rewards"), sp.AVAILABLE_NOW)])
    return read_running_totals(spark, folder)


def start_balances(spark: SparkSession, log: DataFrame, balances: DataFrame, settings: ProcessorSettings) -> list:
    """Decode the purchase topic, set unusable records aside by key and reason, and
    keep the balance table (topic folder ``BALANCES``) current."""
    trigger = settings.trigger_interval
    decoder = sp.start_purchase_decoder(log, settings, trigger)
    masked, unusable = processors.split_purchases(sp.decoded_purchases_stream(spark, settings))
    return [
        decoder,
        start_reward_balances(masked, balances, settings.topic(BALANCES), settings.checkpoint(BALANCES), trigger),
        sp.append_to_folder(unusable, settings.topic("quarantine"), settings.checkpoint("quarantine"), trigger, "quarantine"),
    ]


def reward_balance_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loyalty balance table, kept current over the purchase topic as a stream."""
    settings = settings_for(spark, "reward-balance-stream")
    log = stream_table(spark, tables_dir, PURCHASE_LOG)
    continuous.run_to_end(start_balances(spark, log, read_table(spark, tables_dir, REWARD_BALANCES), settings))
    return read_balances(spark, settings.topic(BALANCES))


def alert_listener(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The alerts topic (written by the alert sink from both logs) consumed
    from its earliest record by a listener with its own progress."""
    settings = settings_for(spark, "alert-listener", threshold)
    batch.alert_sink_to(spark, tables_dir, settings.topic(ALERTS_OUTPUT), threshold)
    topic = stream_folder(spark, settings.topic(ALERTS_OUTPUT), batch.ALERT_TOPIC_DDL)
    sp.await_all([sp.start_alert_listener(topic, settings, sp.AVAILABLE_NOW)])
    return spark.read.parquet(settings.topic("alert-listener")).select("record_key", "alertId", "line")


def _output_rows(spark: SparkSession, settings: ProcessorSettings) -> DataFrame:
    """The records of all output topics, with the input records that gave them."""
    cols = ["log_partition", "log_offset", "record_key", "value", "input_topic"]
    parts = [
        spark.read.schema(OUTPUT_DDL).parquet(settings.topic(topic)).select(F.lit(topic).alias("output_topic"), *cols)
        for topic in (MASKED_PURCHASES_OUTPUT, REWARDS_OUTPUT, ALERTS_OUTPUT)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_processors(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Both processors and the alert listener started together from shared
    settings under one checkpoint root; returns every processor output."""
    settings = settings_for(spark, "run-processors", threshold)
    logs = stream_table(spark, tables_dir, ORDER_LOG), stream_table(spark, tables_dir, PURCHASE_LOG)
    continuous.run_to_end(continuous.start_processors(*logs, settings))
    return _output_rows(spark, settings)


def continuous_end_to_end(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Ingest, both processors and the alert listener running side by side from the
    submitted bodies to all outputs; returns every output record with its request."""
    settings = settings_for(spark, "continuous-end-to-end", threshold)
    submissions = stream_table(spark, tables_dir, ORDER_SUBMISSIONS), stream_table(spark, tables_dir, PURCHASE_SUBMISSIONS)
    continuous.run_to_end(continuous.start_all(*submissions, settings))
    return continuous_outputs(spark, settings)


def continuous_outputs(spark: SparkSession, settings: ProcessorSettings) -> DataFrame:
    """What ``continuous.start_all`` has put out so far, by request."""
    # Ingest publishes a request under its own number as the offset.
    return _output_rows(spark, settings).select(
        "input_topic", "output_topic", F.col("log_offset").alias("request_seq"), "record_key", "value"
    )
