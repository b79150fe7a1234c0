"""Typed records back to keyed JSON in the record format.

Every field is written, in record order, with nulls as ``null`` (never
omitted); doubles as JSON numbers with NaN and infinities as the strings
``"NaN"``, ``"Infinity"``, ``"-Infinity"``; local date-times as
``YYYY-MM-DDThh:mm:ss`` plus a non-zero fraction without trailing zeros.
Decoding an encoded record gives back the same fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.formatting import iso_local_datetime
from shopstream.schemas import ALERT_FIELDS, ORDER_FIELDS, PURCHASE_FIELDS, REWARD_FIELDS

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def record_json(fields: list[tuple[str, str]]) -> Column:
    """The JSON object of a record whose fields are columns of the row."""
    members = [
        (iso_local_datetime(F.col(f"`{name}`")) if kind == "timestamp_ntz" else F.col(f"`{name}`").cast(kind)).alias(
            name
        )
        for name, kind in fields
    ]
    return F.to_json(F.struct(*members), _JSON_OPTIONS)


def order_json() -> Column:
    return record_json(ORDER_FIELDS)


def purchase_json() -> Column:
    return record_json(PURCHASE_FIELDS)


def alert_json() -> Column:
    return record_json(ALERT_FIELDS)


def reward_json() -> Column:
    return record_json(REWARD_FIELDS)


def encode(df: DataFrame, value: Column, keep: list[str], key: str = "record_key") -> DataFrame:
    """Envelope rows: the given columns, the record key and the JSON value."""
    return df.select(*keep, F.col(key).alias("record_key"), value.alias("value"))


def encode_orders(orders: DataFrame) -> DataFrame:
    return encode(orders, order_json(), ["log_partition", "log_offset"])


def encode_purchases(purchases: DataFrame) -> DataFrame:
    return encode(purchases, purchase_json(), ["log_partition", "log_offset"])
