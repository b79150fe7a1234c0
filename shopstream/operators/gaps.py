"""Which offsets of a landed topic are there, as ranges.

A topic partition may hold most of a topic's records, so its offsets are cut into
chunks. Runs of neighbouring offsets are found in every chunk by itself; only the runs,
few where little is missing, are then put in order to join those that meet at the
edges of chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OFFSETS_PER_CHUNK = 1_000_000
RUN = ["first_offset", "last_offset", "offsets", "copies", "from_time", "to_time"]


def _joined(runs: DataFrame, by: list[str]) -> DataFrame:
    """Runs that belong together as one."""
    return runs.groupBy(*by).agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("offsets").alias("offsets"), F.sum("copies").alias("copies"),
        F.min_by("from_time", "first_offset").alias("from_time"), F.max_by("to_time", "last_offset").alias("to_time"),
    )


def offset_ranges(log: DataFrame, offsets_per_chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """Every partition's ranges of landed and of missing offsets, in turn, from the lowest
    to the highest landed one. ``copies`` counts rows beyond one per offset. A missing
    range has the times of the landed offsets beside it."""
    offsets = log.groupBy("log_partition", "log_offset").agg(F.count("*").alias("n"), F.min("log_time").alias("time"))
    chunk = F.floor(F.col("log_offset") / offsets_per_chunk).alias("chunk")
    place = F.row_number().over(Window.partitionBy("log_partition", "chunk").orderBy("log_offset"))
    single = offsets.select("*", chunk).select(
        "log_partition", "chunk", (F.col("log_offset") - place).alias("run"), F.col("log_offset").alias("first_offset"),
        F.col("log_offset").alias("last_offset"), F.lit(1).alias("offsets"), (F.col("n") - 1).alias("copies"),
        F.col("time").alias("from_time"), F.col("time").alias("to_time"),
    )
    runs = _joined(single, ["log_partition", "chunk", "run"])

    order = Window.partitionBy("log_partition").orderBy("first_offset")
    begins = F.coalesce(F.col("first_offset") > F.lag("last_offset").over(order) + 1, F.lit(True)).cast("int")
    landed = _joined(runs.withColumn("begins", begins).withColumn("range", F.sum("begins").over(order)), ["log_partition", "range"])
    before = {"gap_from": F.lag("last_offset").over(order) + 1, "gap_time": F.lag("to_time").over(order)}
    own = F.struct(F.lit(True).alias("landed"), *RUN)
    gap = F.struct(
        F.lit(False).alias("landed"), F.col("gap_from").alias("first_offset"), (F.col("first_offset") - 1).alias("last_offset"),
        (F.col("first_offset") - F.col("gap_from")).alias("offsets"), F.lit(0).cast("long").alias("copies"),
        F.col("gap_time").alias("from_time"), F.col("from_time").alias("to_time"),
    )
    both = F.when(F.col("gap_from").isNull(), F.array(own)).otherwise(F.array(gap, own))
    return landed.withColumns(before).select("log_partition", F.inline(both)).select(
        "log_partition", "first_offset", "last_offset", "landed", "offsets", "copies", "from_time", "to_time"
    )
