"""Loyalty rewards: identity, points, one Reward per purchase, carry-forward.

The loyalty identity is ``lastName,firstName`` as exact text, so namesakes
share a balance whatever their customer id. Points are the total narrowed to a
32-bit int (truncated, saturated); balances add with 32-bit wrap-around.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.formatting import text_or_null
from shopstream.functions.intmath import saturating_int, unsigned32, wrap_int32
from shopstream.operators.alerts import line_total

REWARD_COLUMNS = [
    "rewardId", "customerId", "purchaseTotal", "totalRewardPoints", "currentRewardPoints", "daysFromLastPurchase",
]


def loyalty_id(last_name: Column, first_name: Column) -> Column:
    """``lastName,firstName``; a null name is written as ``null``."""
    return F.concat(text_or_null(last_name), F.lit(","), text_or_null(first_name))


def reward_points(total: Column) -> Column:
    return saturating_int(total)


def with_loyalty_id(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn("loyaltyId", loyalty_id(F.col("lastName"), F.col("firstName")))


def with_points(purchases: DataFrame) -> DataFrame:
    total = line_total(F.col("quantity"), F.col("price"))
    return purchases.withColumn("purchaseTotal", total).withColumn("points", reward_points(F.col("purchaseTotal")))


def reward_record(keep: list[str]) -> list[Column]:
    """Reward columns built from a masked purchase row."""
    total = line_total(F.col("quantity"), F.col("price"))
    points = reward_points(total)
    return [
        *[F.col(c) for c in keep],
        F.lit(None).cast("int").alias("rewardId"),
        loyalty_id(F.col("lastName"), F.col("firstName")).alias("customerId"),
        total.alias("purchaseTotal"),
        points.alias("totalRewardPoints"),
        points.alias("currentRewardPoints"),
        F.lit(0).alias("daysFromLastPurchase"),
    ]


def purchase_rewards(masked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One Reward per valid (masked) purchase, whatever the threshold: total and
    current points are the purchase's points, rewardId null, days 0."""
    keep = ["log_partition", "log_offset", "record_key", "log_time"] if keep is None else keep
    return masked.select(*reward_record(keep))


def add_points(total_points: Column, previous_points: Column) -> Column:
    """32-bit wrapped sum; a null previous balance adds 0."""
    return wrap_int32(total_points.cast("bigint") + F.coalesce(previous_points, F.lit(0)).cast("bigint"))
