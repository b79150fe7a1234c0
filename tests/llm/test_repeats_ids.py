"""Repeated passages go whatever the integer type of the ids; the texts are made up."""

from __future__ import annotations

from shopstream.llm.repeats import remove_repeats


def test_narrow_ids(spark):
    passage = " ".join(f"word{i}" for i in range(80))
    rows = [(i, f"start {i} {passage}") for i in range(20)]
    for kind in ("int", "long"):
        removed = remove_repeats(spark.createDataFrame(rows, f"doc_id {kind}, text string"))
        assert removed.where(f"n_removed >= {len(passage)}").count() == len(rows)
