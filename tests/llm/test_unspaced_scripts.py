"""Near copies of texts written without blanks; the texts are random characters made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopstream.llm.near_duplicates import word_runs
from shopstream.llm.order_minhash import fingerprint, likeness

SCRIPTS = {"Chinese": (0x4E00, 0x5E00), "Japanese": (0x3041, 0x3097), "Thai": (0x0E01, 0x0E2F), "rare Chinese": (0x20000, 0x20400)}


def text_in(script: str) -> str:
    letters = random.Random(script).choices(range(*SCRIPTS[script]), k=400)
    return "".join(map(chr, letters))


@pytest.mark.parametrize("script", SCRIPTS)
def test_one_changed_character_leaves_most_runs(script):
    text = text_in(script)
    hashes, at = word_runs(pa.array([text, text[:200] + "x" + text[201:], text[:200] + "。" + text[200:]]))
    one, changed, marked = [{*hashes[a:b].tolist()} for a, b in zip(at[:-1], at[1:], strict=True)]
    assert len(one) == 396 and marked == one
    assert len(one & changed) == 391


def test_an_inserted_character_leaves_most_of_a_fingerprint(spark):
    texts = [text_in(script) for script in SCRIPTS]
    table = spark.createDataFrame([(t, t[:20] + "x" + t[20:]) for t in texts], "text string, edited string")
    alike = [r[0] for r in table.select(likeness(fingerprint(F.col("text")), fingerprint(F.col("edited")))).collect()]
    assert min(alike) > 0.8
