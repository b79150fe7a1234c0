"""Choosing documents by a bitmap of their ids."""

from __future__ import annotations

from shopstream.llm.repeats import documents_in


def test_documents_are_chosen_without_python_workers(spark):
    rows = [(i if i else None, f"text {i}", i, i) for i in range(500)]
    documents = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, `a.b` int, word int")
    ids = documents.where("doc_id IS NULL OR doc_id % 7 = 0").select("doc_id")
    chosen, others = documents_in(documents, ids), documents_in(documents, ids, wanted=False)
    assert chosen.columns == others.columns == documents.columns
    assert sorted(r["word"] for r in chosen.collect()) == [0, 0, *range(7, 500, 7)]
    assert sorted(r["word"] for r in others.collect()) == [1, 1, 2, 2, *(i for i in range(3, 500) if i % 7)]
    for found in (chosen, others):
        assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()
    assert documents_in(documents, ids.limit(0)).count() == 0
    assert documents_in(documents, ids.limit(0), wanted=False).count() == len(rows) + 3
