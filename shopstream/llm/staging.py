"""Intermediate results, written once to the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopstream.plans.workspace import new_run_folder, shared_root


def staged(df: DataFrame, name: str) -> DataFrame:
    """The rows, written as Parquet and read again: later steps neither repeat
    the work nor depend on the executors that did it."""
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpointed(df: DataFrame) -> DataFrame:
    """The same for small rows that loops pass on; Spark removes them when unused."""
    shared_root(df.sparkSession)
    return df.checkpoint()
