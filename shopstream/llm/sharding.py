"""Dealing rows into shards that all have the mixture of the whole table.

The rows of every source are shuffled by a seeded hash and ranked. A row's rank as a
fraction of its source's size says how far through the source it lies. In the order
of these fractions all sources advance evenly, so that any stretch of it holds each
in proportion; the shards are equal stretches.

Neither a large source nor the whole order is ranked in one task. Hashes and fractions
are spread evenly by nature, so equal ranges of them cut both into buckets of like
size. Rows are ranked inside their bucket, and the buckets' counts do the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.texts import read_documents

#: Rows that one bucket is to hold, and the least number of buckets.
ROWS_PER_BUCKET = 100_000
LEAST_BUCKETS = 256


def ranked(rows: DataFrame, group: list[str], bucket: str, order: list[str]) -> DataFrame:
    """Add ``rank`` (from 0) and ``size``: a row's place in its group, and the group's
    row count. Rows go by ``bucket`` first and by ``order`` inside it."""
    sizes = rows.groupBy(*group, bucket).agg(F.count("*").alias("rows"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *group, bucket, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(whole).alias("size")
    )
    own = F.row_number().over(Window.partitionBy(*group, bucket).orderBy(*order)) - 1
    return rows.withColumn("own", own).join(sizes, [*group, bucket]).withColumn("rank", F.col("before") + F.col("own")).drop("own", "before")


def interleaved_shards(
    rows: DataFrame, source: str = "source", shards: int = 16, seed: int = 0, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Give every row a ``shard`` (from 0) and its ``slot`` there (gapless from 0).

    Shards differ by one row at most, and so does the number of rows of any source
    from one shard to another, but for rounding at both ends (two rows at most).
    The same rows and seed give the same shards, whatever the partitioning. All
    columns are kept, except that ``shard`` and ``slot`` are replaced. A null source
    is a source of its own, equal rows each get a slot, and no rows give none. Rows
    are told apart by all columns but maps and variants, whose order is open where
    nothing else differs.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    hashed = [F.col(f"`{c}`") for c in kept if not any(k in rows.schema[c].dataType.simpleString() for k in ("map<", "variant"))]
    buckets = max(LEAST_BUCKETS, math.ceil(rows.count() / rows_per_bucket))
    shuffled = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        # Sources are compared by a text that is never null, so that they can be joined.
        F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit("")).alias("from"),
        F.xxhash64(F.lit(seed), *hashed).alias("hash"),
        F.xxhash64(F.lit(seed + 1), *hashed).alias("hash2"),
    ).withColumn("range", F.floor((F.col("hash") / 2.0**64 + 0.5) * buckets))
    within = ranked(shuffled, ["from"], "range", ["hash", "hash2"]).withColumn("fraction", (F.col("rank") + 0.5) / F.col("size"))
    spread = within.select("row", "from", "hash", "hash2", "fraction", F.floor(F.col("fraction") * buckets).alias("range"))
    placed = ranked(spread.withColumn("all", F.lit(0)), ["all"], "range", ["fraction", "hash", "hash2", "from"])
    shard = F.expr(f"rank * {shards} DIV size")
    slot = F.col("rank") - F.expr(f"({shard_start(shards)})")
    return placed.withColumn("shard", shard.cast("int")).select("row.*", "shard", slot.alias("slot"))


def shard_start(shards: int) -> str:
    """The first rank of a row's shard: the least one that the division takes there."""
    return f"(CAST(shard AS LONG) * size + {shards - 1}) DIV {shards}"


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write each shard to a folder of its own, ``shard=0`` and so on."""
    placed.write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 16 shards with equal shares of all sources."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = read_documents(spark, tables_dir).select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleaved_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
