"""A table that a stream keeps current by adding what each micro-batch changes.

The table lies in a folder as parts whose rows can be combined in any order and any
grouping, such as sums or latest times. A micro-batch adds one small part, whatever the
size of the table. Whenever there are ``PARTS_PER_LEVEL`` parts of one level, they are
combined into a part of the next, so that few parts are there to be read.

A version names the parts that make up the table after a micro-batch. It is one small
file, written last: readers see all of a micro-batch or nothing, and one that is run
again after a failure finds its version and adds nothing. The table has one writer.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

PARTS_PER_LEVEL = 10
#: Versions that stay for readers that have begun with them.
KEPT_VERSIONS = 20
VERSION_DDL = "version bigint, parts array<struct<name: string, level: int>>"


class Part(NamedTuple):
    name: str
    level: int


class MergedTable:
    """The table in ``folder``; ``combine`` takes rows of several parts (``ddl``) to
    rows of the same columns, and may be applied to its own results."""

    def __init__(self, spark: SparkSession, folder: str, ddl: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.folder, self.ddl, self.combine = spark, folder, ddl, combine
        self.version, self.parts = self.latest()
        #: Parts and versions written by this object, oldest first, with the last version that needs them.
        self.written: dict[str, int | None] = {}

    def latest(self) -> tuple[int | None, list[Part]]:
        try:
            versions = self.spark.read.schema(VERSION_DDL).parquet(f"{self.folder}/versions/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None, []
        last = versions.orderBy("version", ascending=False).first()
        return (last["version"], [Part(*p) for p in last["parts"]]) if last else (None, [])

    def rows_of(self, parts: list[Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(*[f"{self.folder}/parts/{p.name}" for p in parts])

    def read(self) -> DataFrame:
        """The table as of the version that this object knows."""
        return self.combine(self.rows_of(self.parts))

    def write_part(self, rows: DataFrame, level: int) -> Part:
        part = Part(uuid.uuid4().hex, level)
        rows.write.parquet(f"{self.folder}/parts/{part.name}")
        self.written[f"parts/{part.name}"] = None
        return part

    def add(self, rows: DataFrame, version: int) -> None:
        """Publish the table with ``rows`` added as ``version``, unless it is there."""
        if self.version is not None and version <= self.version:
            return
        parts = [*self.parts, self.write_part(self.combine(rows), 0)]
        while full := [level for level, n in Counter(p.level for p in parts).items() if n >= PARTS_PER_LEVEL]:
            merged = [p for p in parts if p.level == full[0]]
            parts = [p for p in parts if p.level != full[0]] + [self.write_part(self.combine(self.rows_of(merged)), full[0] + 1)]
        named = self.spark.createDataFrame([(version, parts)], VERSION_DDL).coalesce(1)
        named.write.mode("append").parquet(f"{self.folder}/versions/{version}")
        self.written[f"versions/{version}"] = None
        self.version, self.parts = version, parts
        self.remove_unused()

    def remove_unused(self) -> None:
        """Remove what this object wrote itself and no kept version needs."""
        needed = {f"parts/{p.name}" for p in self.parts} | {f"versions/{self.version}"}
        for name, last in list(self.written.items()):
            if name in needed:
                continue
            if last is None:
                self.written[name] = self.version
            elif last <= self.version - KEPT_VERSIONS:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                del self.written[name]
