"""Language identification by cross-parsing.

A suffix automaton holds every substring of a sample of text in one language.
Parsing a document with it takes the longest substring that the sample has,
starts anew after it, and so on. The better the language fits, the fewer such
phrases it takes. Their number times the bits that name a place in the sample is
the text's cross-entropy under that language; the least one wins.

Parsing runs on many blocks of text at a time, one symbol a step. A document of
several blocks starts a new phrase at each block, for every language alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.texts import read_documents, slices, starts_of, text_bytes, whole_text

#: The sample of each language: this many different passages of labelled documents, and their length.
TRAINING_DOCUMENTS = 100
PASSAGE_CHARACTERS = 300
#: Passages are ordered by hashes below this; twice as many as needed are fetched.
PLACES = 1 << 40
BLOCK = 256
NEW_PHRASE = 1 << 30
UNDETERMINED = "und"


def symbol_table(samples: dict[str, bytes]) -> np.ndarray:
    """Codes of bytes: ASCII letters and the other letters' bytes in the samples have
    their own, 0 is anything between words, and the last one stands for unknown bytes."""
    own = sorted({b for text in samples.values() for b in text if b >= 0x80} | set(range(97, 123)))
    table = np.zeros(256, np.uint8)
    table[0x80:] = len(own) + 1
    table[own] = np.arange(1, len(own) + 1)
    return table


def symbols(data: np.ndarray, at: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the texts' bytes, with one 0 for each gap between words."""
    codes = table[data]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)
    return codes[keep], starts_of(keep)[at]


def suffix_automaton(codes: np.ndarray, width: int) -> np.ndarray:
    """The transitions of every state, as a flat table. A missing transition leads
    where the root's would, marked as the start of a new phrase."""
    links, lengths, steps, last = [-1], [0], [{}], 0
    for code in codes.tolist():
        new, state = len(links), last
        links.append(0)
        lengths.append(lengths[last] + 1)
        steps.append({})
        while state >= 0 and code not in steps[state]:
            steps[state][code] = new
            state = links[state]
        if state >= 0:
            target = steps[state][code]
            if lengths[target] == lengths[state] + 1:
                links[new] = target
            else:
                copy = len(links)
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                steps.append(dict(steps[target]))
                links[target] = links[new] = copy
                while state >= 0 and steps[state].get(code) == target:
                    steps[state][code] = copy
                    state = links[state]
        last = new
    root = np.zeros(width, np.int32)
    root[list(steps[0])] = [s * width for s in steps[0].values()]
    table = np.tile(root | NEW_PHRASE, (len(steps), 1))
    for row, known in zip(table, steps, strict=True):
        row[list(known)] = [s * width for s in known.values()]
    return table.ravel()


def phrases(codes: np.ndarray, at: np.ndarray, automata: list[np.ndarray]) -> np.ndarray:
    """The number of phrases of each text in each language."""
    blocks = -(-np.diff(at) // BLOCK)
    text = np.repeat(np.arange(len(blocks)), blocks)
    start = at[text] + (np.arange(len(text)) - starts_of(blocks)[text]) * BLOCK
    length = np.minimum(BLOCK, at[text + 1] - start)
    order = np.argsort(-length, kind="stable")
    text, start, length = text[order], start[order], length[order]
    active = np.searchsorted(-length, -np.arange(BLOCK), side="left")
    found = np.empty((len(automata), len(blocks)))
    columns = [codes[start[:n] + step].astype(np.int32) for step, n in enumerate(active.tolist()) if n]
    for i, table in enumerate(automata):
        state, count = np.zeros(len(text), np.int32), np.ones(len(text), np.int32)
        for column in columns:
            n = len(column)
            column = table.take(state[:n] + column)
            count[:n] += column >> 30
            np.bitwise_and(column, NEW_PHRASE - 1, out=state[:n])
        found[i] = np.bincount(text, count, len(blocks))
    return found


def learned_samples(labelled: DataFrame) -> dict[str, bytes]:
    """``TRAINING_DOCUMENTS`` different passages per language, or all if it has fewer, however often each is copied."""
    passage = F.expr(f"substring(text, 1 + length(text) DIV 3, {PASSAGE_CHARACTERS})").alias("passage")
    passages = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", passage).withColumn("place", F.pmod(F.xxhash64("passage"), F.lit(PLACES)))
    different = passages.select("lang", F.xxhash64("passage").alias("hash")).distinct()
    counts = {r["lang"]: r["n"] for r in different.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 2 * TRAINING_DOCUMENTS / n))])
    rows = passages.where(F.col("place") < share[F.col("lang")] * PLACES).distinct().orderBy("lang", "place", "passage").collect()
    chosen = {lang: [r["passage"] for r in rows if r["lang"] == lang][:TRAINING_DOCUMENTS] for lang in sorted(counts)}
    samples = {lang: "\n".join(sorted(passages)).lower().encode() for lang, passages in chosen.items()}
    return {lang: text for lang, text in samples.items() if text.strip()}


def detect_language(documents: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """The language of each whole ``text``, as one of those in ``samples`` (text by language).

    Returns ``doc_id, lang_pred, score``: the score is the winner's weight among
    all languages, from 0 to 1. A text that is null or has no letter, and any text
    if there is no sample, is ``und`` with score 0. A tie goes to the first
    language by name.
    """
    langs = sorted(samples)
    table = symbol_table(samples)
    given = documents.sparkSession.sparkContext.broadcast([samples[lang] for lang in langs])

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = int(table.max()) + 1
        learned = [symbols(np.frombuffer(s, np.uint8), np.array([0, len(s)]), table)[0] for s in given.value]
        automata = [suffix_automaton(codes, width) for codes in learned]
        bits = np.log2([len(codes) + 1 for codes in learned])
        for batch in slices(batches):
            data, at = text_bytes(pc.utf8_lower(batch.column("text")))
            codes, at = symbols(data, at, table)
            lettered = np.diff(starts_of(codes > 0)[at]) > 0
            plain = np.diff(starts_of((codes > 0) & (codes <= 26))[at]) > 0
            for i in np.flatnonzero(lettered & ~plain):
                lettered[i] = any(c.isalpha() for c in batch.column("text")[int(i)].as_py())
            entropy = phrases(codes, at, automata) * bits[:, None] / np.maximum(1, np.diff(at))
            weight = np.exp2(-4 * (entropy - entropy.min(axis=0)))
            won = entropy.argmin(axis=0)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "lang_pred": pa.array([langs[i] if ok else UNDETERMINED for i, ok in zip(won, lettered, strict=True)], pa.string()),
                    "score": pa.array(np.where(lettered, 1 / weight.sum(axis=0), 0.0)),
                }
            )

    rows = documents.select(documents["doc_id"].cast("long"), whole_text())
    if not langs:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(detect, "doc_id long, lang_pred string, score double")


def fold(parts: int) -> Column:
    """The part, from 0, that a document falls in when they are split for a held-out test."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out third."""
    documents = read_documents(spark, tables_dir)
    samples = learned_samples(documents.where(fold(3) != 1))
    return detect_language(documents, samples).withColumn("held_out", fold(3) == 1)
