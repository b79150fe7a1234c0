"""Whole texts as flat byte arrays, so that numpy works on many at a time.

Spark hands each task Arrow batches of rows. The helpers here view the texts of
a batch as one array of UTF-8 bytes with offsets and cut it into slices of
bounded size, which keeps a task's memory steady whatever the text lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
ROWS_PER_BATCH = 1_000


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A table of texts or vectors. Such rows are long, so the session hands
    Python tasks fewer of them at a time than Spark would."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit("")).alias("text")


def schema_with(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` and, after its columns, those of the DDL text ``more``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def map_rows(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType) -> DataFrame:
    """``mapInArrow`` for columns of any name, of which it cannot find those with a dot."""
    names = df.columns

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batch.rename_columns(names) for batch in batches)

    return df.toDF(*[f"c{i}" for i in range(len(names))]).mapInArrow(named, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes, and where each text starts and the last one ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    found = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return found, at - at[0]


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` text bytes; a longer text stands alone, whole.
    In the end the worker, which Spark keeps for later tasks, gives unused memory back."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last
    pa.default_memory_pool().release_unused()


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    if len(ends) == 0 or ends[-1] == 0:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Offsets of runs with these lengths: one more than there are runs."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow string array over the bytes, without copying them."""
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    )


HASH_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash base from 0 to ``n`` modulo 2**64, and their inverses."""
    if len(_powers.get("up", ())) <= n:
        for name, base in (("up", HASH_BASE), ("down", pow(HASH_BASE, -1, 1 << 64))):
            factors = np.full(max(n + 1, SLICE_BYTES + 1024), base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread what differs in any bit over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``, equal for equal runs wherever they lie."""
    up, down = powers(len(values))
    table = mixed(np.arange(1, 257, dtype=np.uint64))
    symbols = table[values] if values.dtype == np.uint8 else values
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(symbols * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
