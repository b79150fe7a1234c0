"""The order and purchase processors as DataFrame plans.

These functions build plans only; they work the same on batch DataFrames and
on streaming ones. Copies of a topic record are removed after decoding,
filtering and masking, so the shuffle carries narrow rows and never an
unmasked card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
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
from shopstream.operators.decode import accepted, decode_orders, decode_purchases, distinct_records, rejected
from shopstream.operators.encode import alert_json, purchase_json, reward_json
from shopstream.operators.masking import CARD, NULL_CARD_REASON, mask_card, purchase_quarantine, require_card
from shopstream.operators.rewards import reward_record
from shopstream.schemas import PURCHASE_FIELDS, names

RECORD = ["log_partition", "log_offset", "record_key"]


def orders(log: DataFrame) -> DataFrame:
    """Decoded orders, one per distinct record."""
    return distinct_records(accepted(decode_orders(log)))


def order_rejects(log: DataFrame) -> DataFrame:
    return distinct_records(rejected(decode_orders(log), RECORD))


def order_alerts(log: DataFrame, threshold: float = DEFAULT_THRESHOLD, extra: list[str] | None = None) -> DataFrame:
    """Alerts of the order processor, with the source record's provenance.

    Only the columns the alert needs are kept before copies are removed, and
    the random alert id is drawn after, once per distinct record."""
    keep = RECORD + (extra or [])
    hv = alert_ops.high_value(accepted(decode_orders(log)), threshold).select(*keep, "orderId", "total")
    return distinct_records(hv).select(*keep, *alert_ops.order_alert_columns(threshold))


def masked_purchases(
    log: DataFrame, on_error: str = "quarantine", extra: list[str] | None = None, fields: list[str] | None = None
) -> DataFrame:
    """Masked purchases, one per distinct record with a card.

    ``fields`` names the purchase fields that are needed (default: all); the
    others do not take part in removing copies.
    The card is masked before copies are removed, so no full card number
    crosses a shuffle or reaches any output."""
    keep = RECORD + ["log_time"] + (extra or [])
    decoded = accepted(decode_purchases(log))
    masked = require_card(decoded, on_error).withColumn(CARD, mask_card(F.col(CARD)))
    return distinct_records(masked.select(*keep, *(fields or names(PURCHASE_FIELDS))))


def decoded_orders(log: DataFrame) -> DataFrame:
    """Every distinct order record, decoded, with its ``decode_fault``."""
    return distinct_records(decode_orders(log))


def decoded_masked_purchases(log: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every distinct purchase record, decoded, with its ``decode_fault`` and
    the card already masked; ``card_missing`` flags a null card. No full card
    number crosses the shuffle that removes copies."""
    keep = RECORD + ["log_time"] + (extra or [])
    decoded = decode_purchases(log)
    return distinct_records(
        decoded.select(
            *keep,
            *[mask_card(F.col(CARD)).alias(CARD) if n == CARD else F.col(n) for n in names(PURCHASE_FIELDS)],
            F.col(CARD).isNull().alias("card_missing"),
            "decode_fault",
        )
    )


def split_purchases(decoded: DataFrame, extra: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(masked purchases with a card, quarantine rows by key and reason) from
    ``decoded_masked_purchases``."""
    keep = RECORD + ["log_time"] + (extra or [])
    ok = F.col("decode_fault").isNull() & ~F.col("card_missing")
    masked = decoded.filter(ok).select(*keep, *names(PURCHASE_FIELDS))
    reason = F.coalesce(F.col("decode_fault"), F.lit(NULL_CARD_REASON))
    quarantine = decoded.filter(~ok).select(*RECORD, reason.alias("reason"))
    return masked, quarantine


def purchase_rejects(log: DataFrame) -> DataFrame:
    """Undecodable and null-card purchase records, by key and reason only."""
    return distinct_records(purchase_quarantine(decode_purchases(log), RECORD))


def purchase_alerts(masked: DataFrame, threshold: float = DEFAULT_THRESHOLD, extra: list[str] | None = None):
    return alert_ops.purchase_alerts(masked, threshold, keep=RECORD + (extra or []))


def envelope(output_topic: str, value: Column) -> Column:
    return F.struct(F.lit(output_topic).alias("output_topic"), value.alias("value"))


def purchase_fanout(masked: DataFrame, threshold: float = DEFAULT_THRESHOLD, extra: list[str] | None = None):
    """Every output of the purchase processor from one pass over the masked
    purchases: the masked copy and the reward for every purchase, and an alert
    for each high-value one. Rows carry ``output_topic``, the source record's
    provenance and key, and the JSON ``value``."""
    keep = RECORD + (extra or [])
    total = alert_ops.line_total(F.col("quantity"), F.col("price"))
    alert_cols = alert_ops.purchase_alert_columns(threshold)
    reward_cols = reward_record([])
    with_parts = masked.withColumn("total", total).select(
        *keep,
        purchase_json().alias("_masked"),
        F.to_json(F.struct(*reward_cols), {"ignoreNullFields": "false"}).alias("_reward"),
        alert_ops.above_threshold(total, threshold).alias("_alerts"),
        *alert_cols,
    )
    outputs = F.array(envelope(MASKED_PURCHASES_OUTPUT, F.col("_masked")), envelope(REWARDS_OUTPUT, F.col("_reward")))
    alert_out = F.when(F.col("_alerts"), F.array(envelope(ALERTS_OUTPUT, alert_json()))).otherwise(
        F.array().cast("array<struct<output_topic:string,value:string>>")
    )
    exploded = with_parts.select(*keep, F.inline(F.concat(outputs, alert_out)))
    return exploded.select("output_topic", *keep, "value")


def reward_envelopes(masked: DataFrame, extra: list[str] | None = None) -> DataFrame:
    keep = RECORD + (extra or [])
    rewards = masked.select(*reward_record(keep))
    return rewards.select(*keep, reward_json().alias("value"))


def masked_envelopes(masked: DataFrame, extra: list[str] | None = None) -> DataFrame:
    keep = RECORD + (extra or [])
    return masked.select(*keep, purchase_json().alias("value"))


def alert_envelopes(alert_rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Alerts as alerts-topic rows: the triggering record's provenance and key,
    the alert's source and input topic, and the alert as JSON."""
    keep = RECORD + ["source"] + (extra or [])
    input_topic = F.when(F.col("source") == F.lit(alert_ops.ORDER_ALERT_SOURCE), F.lit(ORDERS_INPUT)).otherwise(
        F.lit(PURCHASE_INPUT)
    )
    return alert_rows.select(*keep, input_topic.alias("input_topic"), alert_json().alias("value"))
