"""The streamed balance table equals the merge in one go, however the input arrives."""

from __future__ import annotations

import os

from helpers import as_set, spark_rows
from pyspark.sql import functions as F

from shopstream.config import ProcessorSettings
from shopstream.plans import catalog as batch
from shopstream.schemas import TOPIC_LOG_DDL
from shopstream.sources.tables import read_table, stream_folder
from shopstream.streaming import catalog as streams
from shopstream.streaming import continuous
from shopstream.streaming.balances import read_balances
from shopstream.streaming.merged_table import KEPT_VERSIONS, PARTS_PER_LEVEL, MergedTable

COLUMNS = ["customerId", "previousTotalPoints", "updatedAt"]


def test_batches_out_of_order_repeated_and_interrupted(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    log, balances = read_table(spark, tables, "purchase_log"), read_table(spark, tables, "reward_balances")
    settings = ProcessorSettings(f"{tmp_path}/topics", f"{tmp_path}/checkpoints", trigger_interval="0 seconds")
    part = F.pmod(F.xxhash64("log_offset"), F.lit(4))

    def run():
        stream = stream_folder(spark, f"{tmp_path}/log", TOPIC_LOG_DDL, max_files_per_trigger=1)
        continuous.run_to_end(streams.start_balances(spark, stream, balances, settings))

    for first in (0, 2):
        for i in (first, first + 1):
            log.where(part == i).orderBy("log_time", ascending=False).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        run()
        so_far = log.where(part < first + 2)
        so_far.write.parquet(f"{tmp_path}/tables-{first}/purchase_log.parquet")
        balances.write.parquet(f"{tmp_path}/tables-{first}/reward_balances.parquet")
        got = spark_rows(read_balances(spark, settings.topic("reward-balances")))
        want = spark_rows(batch.reward_balance_merge(spark, f"{tmp_path}/tables-{first}"))
        assert as_set(got, COLUMNS) == as_set(want, COLUMNS)
        # as if the query had stopped before it noted that its last micro-batch is done
        commits = f"{settings.checkpoint('reward-balances')}/commits"
        last = max(int(n) for n in os.listdir(commits) if n.isdigit())
        for name in (str(last), f".{last}.crc"):
            os.remove(f"{commits}/{name}")
    run()
    assert as_set(spark_rows(read_balances(spark, settings.topic("reward-balances"))), COLUMNS) == as_set(want, COLUMNS)
    assert set(spark.read.parquet(settings.topic("quarantine")).columns) == {"log_partition", "log_offset", "record_key", "reason"}


def test_parts_are_merged_and_old_ones_removed(spark, tmp_path):
    def summed(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    folder, batches = str(tmp_path), KEPT_VERSIONS + 2 * PARTS_PER_LEVEL + 5
    table = MergedTable(spark, folder, "k string, n long", summed)
    assert table.read().count() == 0
    for i in range(batches):
        table.add(spark.createDataFrame([("all", 1), (f"batch {i}", 1)], "k string, n long").coalesce(1), i)
        table.add(spark.createDataFrame([("all", 1)], "k string, n long"), i)  # run again: adds nothing
    again = MergedTable(spark, folder, "k string, n long", summed)
    rows = {r["k"]: r["n"] for r in again.read().collect()}
    assert rows == {"all": batches} | {f"batch {i}": 1 for i in range(batches)}
    assert again.version == batches - 1 and len(again.parts) < PARTS_PER_LEVEL * 2
    assert len(os.listdir(f"{folder}/versions")) <= KEPT_VERSIONS + 2
    # What another writer left behind is not touched.
    again.add(spark.createDataFrame([("all", 1)], "k string, n long"), batches)
    assert len(os.listdir(f"{folder}/versions")) <= KEPT_VERSIONS + 3
