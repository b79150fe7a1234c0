"""Training samples of languages whose texts are copied; the texts are made up."""

from __future__ import annotations

from shopstream.llm.language import TRAINING_DOCUMENTS, learned_samples


def test_copies_do_not_shrink_a_sample(spark):
    rows = spark.range(80_000).selectExpr("'en' AS lang", "concat('text number ', id % 400) AS text")
    rows = rows.unionByName(spark.range(400).selectExpr("'de' AS lang", "concat('Text Nummer ', id) AS text"))
    passages = {lang: len(text.split(b"\n")) for lang, text in learned_samples(rows).items()}
    assert passages.keys() == {"de", "en"}
    assert set(passages.values()) == {TRAINING_DOCUMENTS}
