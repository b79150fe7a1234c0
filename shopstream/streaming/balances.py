"""The loyalty balance table, kept current while purchases stream in.

Earnings add up in any order, so a micro-batch only adds its sum per customer; the
balance is what the parts of the table give together (``shopstream.streaming.merged_table``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.intmath import TWO_POW_32, unsigned32, wrap_int32
from shopstream.operators.rewards import purchase_rewards
from shopstream.streaming.merged_table import MergedTable
from shopstream.streaming.processors import _trigger

#: ``updatedAt`` is the time of the balance before the stream, ``earnedAt`` that of the last reward since.
PARTS_DDL = "customerId string, points int, updatedAt timestamp, earnedAt timestamp"


def combined(parts: DataFrame) -> DataFrame:
    """One row per customer. Points wrap around at 32 bits; without any they stay null."""
    return parts.groupBy("customerId").agg(
        wrap_int32(F.pmod(F.sum(unsigned32(F.col("points"))), F.lit(TWO_POW_32))).alias("points"),
        F.max("updatedAt").alias("updatedAt"),
        F.max("earnedAt").alias("earnedAt"),
    )


def balance_table(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(spark, folder, PARTS_DDL, combined)


def read_balances(spark: SparkSession, folder: str) -> DataFrame:
    """The balances after the last micro-batch, one row per customer."""
    updated = F.coalesce("earnedAt", "updatedAt").alias("updatedAt")
    return balance_table(spark, folder).read().select("customerId", F.col("points").alias("previousTotalPoints"), updated)


def start_reward_balances(
    masked_purchases: DataFrame, balances: DataFrame, folder: str, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Add the points of streamed purchases to the balance table in ``folder``.

    ``balances`` are those before the stream's first start; later starts go on from
    the stored table. Purchases must come without copies."""
    table = balance_table(masked_purchases.sparkSession, folder)
    before = balances.select("customerId", F.col("previousTotalPoints").alias("points"), "updatedAt", F.lit(None).cast("timestamp").alias("earnedAt"))
    table.add(before, -1)
    earned = purchase_rewards(masked_purchases, ["log_time"]).select(
        "customerId", F.col("currentRewardPoints").alias("points"), F.lit(None).cast("timestamp").alias("updatedAt"),
        F.col("log_time").alias("earnedAt"),
    )

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= table.version:
            batch.write.format("noop").mode("overwrite").save()  # streaming state is only kept for batches that run
        table.add(batch, batch_id)

    writer = (
        earned.writeStream.foreachBatch(add_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(f"reward-balances-{uuid.uuid4().hex[:8]}")
    )
    return _trigger(writer, trigger).start()
