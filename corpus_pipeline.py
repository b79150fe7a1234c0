"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as written to the
cluster's shared folder. Only the last one returns something other than documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import near_duplicates as duplicates
from shopstream.llm.bpe import vocabulary_path
from shopstream.llm.packing import packed_sequences
from shopstream.llm.quality import learn_from, score_quality
from shopstream.llm.repeats import remove_repeats
from shopstream.llm.secret_scan import redact_secrets
from shopstream.llm.staging import staged
from shopstream.llm.texts import read_documents


def with_text(documents: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The documents with a new text, and its length where they have a column for that."""
    changed = documents.withColumn("text", F.expr(text))
    return (changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else changed).select(columns)


def good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, learned from the labels, rejects."""
    field = learn_from(documents, read_documents(spark, tables_dir, "labels"))
    return score_quality(documents, field).where("predicted = 1").select(documents.columns)


def distinct_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every class of near duplicates."""
    others = duplicates.near_duplicates(documents).where("doc_id <> class_id").select("doc_id")
    return documents.join(others, "doc_id", "left_anti").select(documents.columns)


def without_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages that occur more than once. A character cut in two goes with them."""
    text = r"CASE WHEN n_removed = 0 THEN text ELSE replace(make_valid_utf8(CAST(kept AS STRING)), '�', '') END"
    return with_text(remove_repeats(documents), text, documents.columns)


def without_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials by a fixed note."""
    return with_text(redact_secrets(documents), "text", documents.columns)


def training_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in a training sequence."""
    return packed_sequences(documents, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_passages),
    ("secrets", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each result written and read again."""
    documents = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        documents = staged(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
