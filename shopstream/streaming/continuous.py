"""All parts of the event system running side by side.

Ingest publishes submitted orders and purchases to the two input topics. The
processors follow these topics, or any others in the same layout, and write the masked
purchases, rewards and alerts. The log follows what the processors receive and emit,
and the listener follows the alerts.

Every part is a streaming query of its own with its own progress under one checkpoint
root. A part follows another through the folder that the other one commits its
micro-batches to, so all start at once, none waits for a backlog, and a part that is
stopped or fails takes up its work where it left off. Started again with the same
settings, nothing is lost or put out twice, and ids and times that were generated stay
as published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.config import ALERTS_OUTPUT, ORDERS_INPUT, PURCHASE_INPUT, ProcessorSettings
from shopstream.operators import audit, ingest
from shopstream.operators.alerts import order_alerts
from shopstream.operators.decode import accepted, rejected
from shopstream.operators.encode import order_json, purchase_json
from shopstream.plans import processors
from shopstream.schemas import TOPIC_LOG_DDL
from shopstream.sources.tables import stream_folder
from shopstream.sources.topics import publish_frame
from shopstream.streaming import processors as sp

#: Folders beside the topics: what was refused or could not be processed, and the log.
REFUSED_SUBMISSIONS = "refused-submissions"
QUARANTINE = "quarantine"
LOG = "log"

ALERTS_TOPIC_DDL = "record_key string, value string"
ALERT_FIELDS_DDL = "alertId string, severity string, message string, source string"


def start_ingest(order_submissions: DataFrame, purchase_submissions: DataFrame, settings: ProcessorSettings) -> list[StreamingQuery]:
    """Publish submitted bodies to the input topics, each request once. Unusable ones
    are set aside by request number and reason, without the body."""

    def publish(records: DataFrame, key: str, value: Column, topic: str) -> StreamingQuery:
        frame = publish_frame(records, F.col(key), value, F.col("request_seq"), ["request_seq"])
        return sp.append_to_folder(
            frame, settings.topic(topic), settings.checkpoint(f"ingest-{topic}"), settings.trigger_interval, f"ingest-{topic}"
        )

    refused = ingest.order_submission_rejects(order_submissions).withColumn("input_topic", F.lit(ORDERS_INPUT)).unionByName(
        ingest.purchase_submission_rejects(purchase_submissions).withColumn("input_topic", F.lit(PURCHASE_INPUT))
    )
    return [
        publish(ingest.normalize_orders(order_submissions), "orderId", order_json(), ORDERS_INPUT),
        publish(ingest.normalize_purchases(purchase_submissions), "purchaseId", purchase_json(), PURCHASE_INPUT),
        sp.append_to_folder(
            refused, settings.topic(REFUSED_SUBMISSIONS), settings.checkpoint(REFUSED_SUBMISSIONS), settings.trigger_interval,
            REFUSED_SUBMISSIONS,
        ),
    ]


def start_processors(order_topic: DataFrame, purchase_topic: DataFrame, settings: ProcessorSettings) -> list[StreamingQuery]:
    """Start the order processor, the purchase processor, their log and the alert listener.

    Both topics are streams in the landed-log layout. Each is decoded once; all other
    parts follow the decoded records. The alerts of both kinds have one writer."""
    spark, trigger = order_topic.sparkSession, settings.trigger_interval
    decoders = [sp.start_order_decoder(order_topic, settings, trigger), sp.start_purchase_decoder(purchase_topic, settings, trigger)]
    decoded_orders, decoded_purchases = sp.decoded_orders_stream(spark, settings), sp.decoded_purchases_stream(spark, settings)
    orders = accepted(decoded_orders)
    masked, unusable = processors.split_purchases(decoded_purchases)
    alerts = sp.start_combined_alerts(order_alerts(orders, settings.threshold), decoded_purchases, settings, trigger)

    quarantine = rejected(decoded_orders, processors.RECORD).withColumn("input_topic", F.lit(ORDERS_INPUT)).unionByName(
        unusable.withColumn("input_topic", F.lit(PURCHASE_INPUT))
    )
    alerts_topic = stream_folder(spark, settings.topic(ALERTS_OUTPUT), ALERTS_TOPIC_DDL)
    return [
        *decoders,
        alerts,
        *sp.start_purchase_topics(masked, settings, trigger),
        sp.append_to_folder(quarantine, settings.topic(QUARANTINE), settings.checkpoint(QUARANTINE), trigger, QUARANTINE),
        sp.append_to_folder(
            log_lines(orders, masked, alerts_topic), settings.topic(LOG), settings.checkpoint(LOG), trigger, LOG,
            partition_by=["kind"], file_format="text",
        ),
        sp.start_alert_listener(alerts_topic, settings, trigger),
    ]


def log_lines(orders: DataFrame, masked_purchases: DataFrame, alerts_topic: DataFrame) -> DataFrame:
    """A line for every order received, purchase masked and alert emitted, with its ``kind``."""
    alerts = alerts_topic.select("record_key", F.from_json("value", ALERT_FIELDS_DDL).alias("a")).select("record_key", "a.*")
    parts = [
        (orders, "received-order", audit.received_order_line()),
        (masked_purchases, "masked-purchase", audit.masked_purchase_line()),
        (alerts, "emitted-alert", audit.emitted_alert_line()),
    ]
    lines = [df.select(F.lit(kind).alias("kind"), line.alias("line")) for df, kind, line in parts]
    return lines[0].unionByName(lines[1]).unionByName(lines[2])


def start_all(order_submissions: DataFrame, purchase_submissions: DataFrame, settings: ProcessorSettings) -> list[StreamingQuery]:
    """Start ingest and the processors that follow it. Started again with the same
    settings, every part goes on from where it was."""
    spark = order_submissions.sparkSession
    ingesting = start_ingest(order_submissions, purchase_submissions, settings)
    topics = [stream_folder(spark, settings.topic(t), TOPIC_LOG_DDL) for t in (ORDERS_INPUT, PURCHASE_INPUT)]
    return [*ingesting, *start_processors(*topics, settings)]


def process_available(queries: list[StreamingQuery]) -> None:
    """Wait until all input that is there has passed through every part. Each query
    comes after those it follows. Fails if one of them has failed."""
    for query in queries:
        query.processAllAvailable()


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Process what is there, then stop every part."""
    try:
        process_available(queries)
    finally:
        sp.stop_all(queries)
