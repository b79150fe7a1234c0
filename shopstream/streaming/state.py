"""Per-customer running loyalty totals over a stream of rewards.

Each micro-batch is summed like a table (``shopstream.operators.running``), which
spreads the rewards of a busy customer over many tasks. Every customer's total so
far enters as a first reward. The new totals are written beside the rewards, those
of changed customers only, and of all customers in every ``ALL_TOTALS_EVERY``-th
micro-batch, so few earlier ones need to be read.

A micro-batch writes to folders of its own and then names them in its commit. One
that is run again after a failure takes new folders, or changes nothing if its
commit is there. Readers take what the commits name.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.intmath import TWO_POW_32, unsigned32, wrap_int32
from shopstream.operators.running import running_totals
from shopstream.streaming.processors import _trigger

REWARD_ROW_DDL = (
    "log_partition int, log_offset bigint, record_key string, log_time timestamp, rewardId int, "
    "customerId string, purchaseTotal double, totalRewardPoints int, currentRewardPoints int, "
    "daysFromLastPurchase int"
)
TOTALS_DDL = "customerId string, currentRewardPoints int, batch bigint"
ALL_TOTALS_EVERY = 100


def committed(spark: SparkSession, folder: str, batches: str) -> list[str]:
    """The names under which the micro-batches that the path pattern fits have written."""
    try:
        return [r["name"] for r in spark.read.schema("name string").parquet(f"{folder}/commits/{batches}").collect()]
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def totals_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Every customer's total after the micro-batches before this one."""
    first = max(0, batch_id - 1) // ALL_TOTALS_EVERY * ALL_TOTALS_EVERY
    names = committed(spark, folder, "{" + ",".join(map(str, range(first, batch_id))) + "}") if batch_id else []
    if len(names) != batch_id - first:
        raise RuntimeError(f"{folder} lacks totals of micro-batches from {first} to {batch_id - 1}")
    if not names:
        return spark.createDataFrame([], TOTALS_DDL).drop("batch")
    totals = spark.read.schema(TOTALS_DDL).parquet(*[f"{folder}/totals/{name}" for name in names])
    return totals.groupBy("customerId").agg(F.max_by("currentRewardPoints", "batch").alias("currentRewardPoints"))


def start_running_totals(rewards: DataFrame, folder: str, checkpoint: str, trigger: str) -> StreamingQuery:
    """Write reward rows with each loyalty id's running total, carried across micro-batches."""
    spark = rewards.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(f"{folder}/earned/{name}")
        if committed(spark, folder, str(batch_id)):
            return
        rows = spark.read.schema(batch.schema).parquet(f"{folder}/earned/{name}")
        before = totals_before(spark, folder, batch_id)
        present = before.join(rows.select("customerId").distinct(), "customerId", "left_semi")
        carried = present.withColumns({"log_time": F.expr("timestamp'0001-01-02T00:00:00Z'"), "carried": F.lit(True)})
        summed = running_totals(rows.withColumn("carried", F.lit(False)).unionByName(carried, allowMissingColumns=True))
        summed.where("NOT carried").drop("carried").write.parquet(f"{folder}/rewards/{name}")
        earned = rows.select("customerId", "currentRewardPoints")
        changed = earned.unionByName(present if batch_id % ALL_TOTALS_EVERY else before)
        total = wrap_int32(F.pmod(F.sum(unsigned32(F.col("currentRewardPoints"))), F.lit(TWO_POW_32)))
        totals = changed.groupBy("customerId").agg(total.alias("currentRewardPoints"), F.lit(batch_id).cast("long").alias("batch"))
        totals.write.parquet(f"{folder}/totals/{name}")
        spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("append").parquet(f"{folder}/commits/{batch_id}")

    writer = (
        rewards.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(f"running-rewards-{uuid.uuid4().hex[:8]}")
    )
    return _trigger(writer, trigger).start()


def read_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The reward rows of all committed micro-batches."""
    names = committed(spark, folder, "*")
    if not names:
        return spark.createDataFrame([], REWARD_ROW_DDL)
    return spark.read.schema(REWARD_ROW_DDL).parquet(*[f"{folder}/rewards/{name}" for name in names])
