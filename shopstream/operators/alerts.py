"""Line totals, the high-value filter and HIGH_VALUE alerts.

The total is quantity times price in double precision, unrounded. An alert is
raised when the total lies strictly above the threshold; a NaN total never
alerts (Spark orders NaN above every number, so the guard is explicit).
Alert ids are random UUIDs and alert times the run's wall clock, so plans that
write alerts must materialize them once and read them back, never recompute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.config import (
    ALERT_SEVERITY,
    DEFAULT_THRESHOLD,
    ORDER_ALERT_SOURCE,
    PURCHASE_ALERT_SOURCE,
)
from shopstream.functions.formatting import text_or_null, two_decimals

PROVENANCE = ["log_partition", "log_offset", "record_key"]
ALERT_COLUMNS = ["alertId", "severity", "message", "source", "timestamp"]


def line_total(quantity: Column, price: Column) -> Column:
    """quantity x price as an unrounded double; a missing number counts as 0."""
    return F.coalesce(quantity, F.lit(0)).cast("double") * F.coalesce(price, F.lit(0.0)).cast("double")


def above_threshold(total: Column, threshold: float) -> Column:
    return (total > F.lit(float(threshold))) & ~F.isnan(total)


def with_total(df: DataFrame) -> DataFrame:
    return df.withColumn("total", line_total(F.col("quantity"), F.col("price")))


def high_value(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows whose total lies strictly above the threshold, with ``total`` added."""
    return with_total(df).filter(above_threshold(F.col("total"), threshold))


def _alert(subject: Column, total: Column, threshold: float, kind: str, source: str) -> list[Column]:
    message = F.concat(
        F.lit(f"{kind} "), text_or_null(subject), F.lit(" total "), two_decimals(total),
        F.lit(" exceeds threshold "), two_decimals(F.lit(float(threshold))),
    )
    return [
        F.expr("uuid()").alias("alertId"),
        F.lit(ALERT_SEVERITY).alias("severity"),
        message.alias("message"),
        F.lit(source).alias("source"),
        F.localtimestamp().alias("timestamp"),
    ]


def order_alert_columns(threshold: float = DEFAULT_THRESHOLD) -> list[Column]:
    """Alert columns for a high-value order row that carries ``total``."""
    return _alert(F.col("orderId"), F.col("total"), threshold, "Order", ORDER_ALERT_SOURCE)


def purchase_alert_columns(threshold: float = DEFAULT_THRESHOLD) -> list[Column]:
    """Alert columns for a high-value purchase row that carries ``total``."""
    return _alert(F.col("customerId"), F.col("total"), threshold, "Purchase", PURCHASE_ALERT_SOURCE)


def order_alerts(orders: DataFrame, threshold: float = DEFAULT_THRESHOLD, keep=None) -> DataFrame:
    """One alert per high-value order, naming the order id and its total."""
    keep = PROVENANCE if keep is None else keep
    return high_value(orders, threshold).select(*keep, *order_alert_columns(threshold))


def purchase_alerts(masked: DataFrame, threshold: float = DEFAULT_THRESHOLD, keep=None) -> DataFrame:
    """One alert per high-value masked purchase, naming the payload's customer
    id (not the purchase id, not the loyalty id) and its total."""
    keep = PROVENANCE if keep is None else keep
    return high_value(masked, threshold).select(*keep, *purchase_alert_columns(threshold))


def all_alerts(order_alert_rows: DataFrame, purchase_alert_rows: DataFrame) -> DataFrame:
    """Both alert kinds as one stream, no deduplication; ``source`` tells them apart."""
    return order_alert_rows.unionByName(purchase_alert_rows)
