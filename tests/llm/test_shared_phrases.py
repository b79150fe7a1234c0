"""Texts that share a phrase: too short for a repeated passage, or copied very often."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from shopstream.llm.repeats import LENGTH, copied, remove_repeats


def test_short_phrases_stay(spark):
    # Made-up texts: random letters around one phrase.
    letters = random.Random(3)
    phrase, *others = ("".join(letters.choices("abcdefgh ", k=n)) for n in [LENGTH - 80] + [300] * 12)
    texts = [before + phrase + after for before, after in zip(others[::2], others[1::2], strict=True)]
    removed = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (bytes(r["kept"]).decode(), r["n_removed"], r["n_spans"]) for r in removed} == {i: (t, 0, 0) for i, t in enumerate(texts)}


def test_copies_of_a_busy_passage_spread(spark):
    """Copies of one stretch are found without gathering them in one task."""
    busy = "id AS doc_id, 0L AS start, 10L AS count, 7L AS anchor, 8L AS whole"
    lone = "id + 4000 AS doc_id, 0L AS start, 10L AS count, 7L AS anchor, id + 100 AS whole"
    several = spark.range(4000).selectExpr(*busy.split(", ")).unionByName(spark.range(50).selectExpr(*lone.split(", ")))
    kinds = several.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "count")).alias("one"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tasks = copied(several, kinds).groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("doc_id")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(n for _, n, _ in tasks) == 4000 and max(last for *_, last in tasks) == 3999
    assert max(n for _, n, _ in tasks) < 1000
