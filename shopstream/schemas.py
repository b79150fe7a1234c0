"""The records of the retail event system and the tables they arrive in.

Field names are the JSON wire names, in record order. Order and Purchase come
from the ingest endpoints; Alert and Reward are produced by the processors.
"""

from __future__ import annotations

# Record fields in record order, with their Spark SQL types.
ORDER_FIELDS: list[tuple[str, str]] = [
    ("orderId", "string"),
    ("productName", "string"),
    ("quantity", "int"),
    ("price", "double"),
    ("customerEmail", "string"),
    ("timestamp", "timestamp_ntz"),
]

PURCHASE_FIELDS: list[tuple[str, str]] = [
    ("purchaseId", "string"),
    ("firstName", "string"),
    ("lastName", "string"),
    ("customerId", "string"),
    ("creditCardNumber", "string"),
    ("itemPurchased", "string"),
    ("department", "string"),
    ("employeeId", "string"),
    ("quantity", "int"),
    ("price", "double"),
    ("purchaseDate", "timestamp_ntz"),
    ("zipCode", "string"),
    ("storeId", "string"),
]

ALERT_FIELDS: list[tuple[str, str]] = [
    ("alertId", "string"),
    ("severity", "string"),
    ("message", "string"),
    ("source", "string"),
    ("timestamp", "timestamp_ntz"),
]

REWARD_FIELDS: list[tuple[str, str]] = [
    ("rewardId", "int"),
    ("customerId", "string"),
    ("purchaseTotal", "double"),
    ("totalRewardPoints", "int"),
    ("currentRewardPoints", "int"),
    ("daysFromLastPurchase", "int"),
]


def names(fields: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in fields]


def ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in fields)


# A landed topic: one row per record copy; (log_partition, log_offset) names a record.
TOPIC_LOG_DDL = (
    "log_partition int, log_offset bigint, log_time timestamp, "
    "record_key string, record_value string"
)
RECORD_ID = ["log_partition", "log_offset"]

# Raw ingest request bodies; request_seq names a request.
SUBMISSIONS_DDL = "request_seq bigint, received_at timestamp, body string"
REQUEST_ID = ["request_seq"]

# Loyalty balances before the period, one row per loyalty id.
BALANCES_DDL = "customerId string, previousTotalPoints int, updatedAt timestamp"
