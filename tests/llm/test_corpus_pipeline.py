"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import os

import corpus_pipeline
from shopstream.llm.texts import read_documents


def test_stages_keep_the_columns_of_documents(spark, data_root):
    tables = os.path.join(data_root, "odd")
    documents = read_documents(spark, tables)
    before = documents.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, tables).checkpoint()
        assert documents.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert 0.6 * before < documents.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, documents, tables)
    assert packed.select("doc_id").distinct().count() == documents.count()
