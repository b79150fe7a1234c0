"""Reading the retail tables, in batch or as streams.

A tables folder holds one Parquet table per name (``<name>.parquet``, a file or
a folder of files). Landed topics and submission folders can also be read as
streams: a file stream watches the folder and picks up new files, so the same
operators run continuously over data still arriving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.schemas import BALANCES_DDL, SUBMISSIONS_DDL, TOPIC_LOG_DDL

ORDER_LOG = "order_log"
PURCHASE_LOG = "purchase_log"
ORDER_SUBMISSIONS = "order_submissions"
PURCHASE_SUBMISSIONS = "purchase_submissions"
REWARD_BALANCES = "reward_balances"

_DDL = {
    ORDER_LOG: TOPIC_LOG_DDL,
    PURCHASE_LOG: TOPIC_LOG_DDL,
    ORDER_SUBMISSIONS: SUBMISSIONS_DDL,
    PURCHASE_SUBMISSIONS: SUBMISSIONS_DDL,
    REWARD_BALANCES: BALANCES_DDL,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table by name, with its fixed schema (never inferred)."""
    reader = spark.read
    if name in _DDL:
        reader = reader.schema(_DDL[name])
    return reader.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A table as a file stream from its earliest file.

    The table may be a single file or a folder of part files; part files that
    land later are picked up. The path is given as a pattern, as a file stream
    takes a single file only that way.
    """
    return stream_folder(
        spark, f"{table_path(tables_dir, name)[:-1]}[t]", _DDL[name], max_files_per_trigger=max_files_per_trigger
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    ddl,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream with a fixed schema
    (DDL text or a StructType).

    ``recursive`` also picks up files landed in subfolders (one per delivery)."""
    reader = spark.readStream.schema(ddl)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
