"""Removing passages that occur more than once, to the byte.

A byte goes if any string of ``LENGTH`` bytes that covers it also starts somewhere
else, in the same or another text. Looking up the string that starts at every byte
would move many times the corpus, so strings are compared in groups. Among the
runs of ``GRAM`` bytes inside a string, the one with the least hash is its anchor.
Equal strings have equal anchors at equal places. Neighbouring strings mostly
share their anchor and form a stretch, which is looked up as a whole:

* an anchor that occurs once rules out its whole stretch,
* stretches that are equal throughout are repeated throughout,
* what remains lies at the edges of repeated passages. There the stretches of an
  anchor meet in one task, which merges the Burrows-Wheeler transforms of their
  shards and reads repeated strings off the intervals of common prefixes.

An anchor with too many different stretches for one task has its strings counted
by hash instead, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.staging import staged
from shopstream.llm.texts import gather, map_rows, mixed, powers, read_documents, schema_with, slices, starts_of, text_bytes, whole_text
from shopstream.llm.transforms import repeated_starts

LENGTH = 200
#: Finding anchors takes some hundred bytes of memory for each byte of text.
SLICE = 1 << 19
GRAM = 50
#: Low bits of a sort key that hold the place of a gram; a task's slice of text is shorter than that.
PLACE_BITS = 28
#: Stretches of one anchor that a single task compares; those of busier anchors are compared string by string.
STRETCHES_PER_TASK = 5_000
#: Size of the bitmap that tells which documents cannot have a given kind of row.
BITMAP_BITS = 22


def rolling(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any stretch of the bytes follows."""
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mixed(np.arange(1, 257, dtype=np.uint64))[data] * up[: len(data)], out=sums[1:])
    return sums, down


def stretches(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each text's strings of ``LENGTH`` bytes, grouped by anchor: the text, the first
    string's start there, the number of strings, and hashes of the anchor and of all
    bytes of the stretch."""
    count = len(data) - LENGTH + 1
    if count < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums, down = rolling(data)
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    shift, window = np.uint64(PLACE_BITS), LENGTH - GRAM + 1
    keys = (grams >> shift << shift) | np.arange(len(grams), dtype=np.uint64)
    blocks = np.concatenate([keys, np.full(-len(keys) % window, np.iinfo(np.uint64).max)]).reshape(-1, window)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(after[:count], before[window - 1 : window - 1 + count]) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[:count]
    inside = np.arange(count) + LENGTH <= at[text + 1]
    edge = np.ones(count, bool)
    edge[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(edge)
    last = np.append(first[1:], count)
    first, last = first[inside[first]], last[inside[first]]
    place = ((last - first) * LENGTH + anchor[first] - first).astype(np.uint64)
    whole = mixed((sums[last - 1 + LENGTH] - sums[first]) * down[first] + mixed(place))
    return text[first], first - at[text[first]], last - first, grams[anchor[first]], whole


def string_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``LENGTH`` bytes inside each stretch, and the stretch of each."""
    sums, down = rolling(data)
    counts = np.diff(at) - LENGTH + 1
    start = gather(np.arange(len(data)), at[:-1], counts)
    return mixed((sums[start + LENGTH] - sums[start]) * down[start]), np.repeat(np.arange(len(counts)), counts)


def find_stretches(documents: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            text, start, count, anchor, whole = stretches(*text_bytes(batch.column("text")))
            columns = [pa.array(start), pa.array(count), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), *columns], names=["doc_id", "start", "count", "anchor", "whole"])

    return documents.mapInArrow(find, "doc_id long, start long, count long, anchor long, whole long")


def slot_of(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(1 << BITMAP_BITS))


def documents_in(documents: DataFrame, ids: DataFrame, wanted: bool = True) -> DataFrame:
    """The documents that may be among ``ids``, or those that surely are not.

    A bitmap of fixed size decides, so that the texts of other documents need not be
    moved to find out; a join must follow where it matters. Spark looks it up itself:
    a Python step here would give every task a second worker beside that of the next step."""
    slots = ids.select(slot_of(ids["doc_id"]).alias("slot"))
    bit = F.expr("shiftleft(1L, CAST(slot & 31 AS INT))")
    bitmap = staged(slots.groupBy(F.shiftright("slot", 5).alias("word")).agg(F.bit_or(bit).alias("bits")), "document-bitmap")
    slot = slot_of(documents["doc_id"])
    marked = (bitmap["word"] == F.shiftright(slot, 5)) & (F.getbit(bitmap["bits"], slot % 32) == 1)
    return documents.join(F.broadcast(bitmap), marked, "left_semi" if wanted else "left_anti")


def edge_spans(documents: DataFrame, unclear: DataFrame) -> DataFrame:
    """Spans of repeated strings in stretches that are not repeated as a whole.

    ``unclear`` has one row per different stretch of an anchor with several:
    ``doc_id, start, count, anchor`` and ``busy``, whether the anchor has too many
    of them for one task."""
    places = unclear.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "anchor", "busy")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            data, at = text_bytes(batch.column("text"))
            rows = [(i, p["start"], p["count"], p["anchor"], p["busy"]) for i, ps in enumerate(batch.column("places").to_pylist()) for p in ps]
            text, start, count, anchor, busy = (np.array(c) for c in zip(*rows, strict=True))
            length = count + LENGTH - 1
            raw = gather(data, at[text] + start, length)
            out = starts_of(length).astype(np.int32)
            strings = pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(out), pa.py_buffer(raw)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array(start), pa.array(anchor), pa.array(busy), strings],
                names=["doc_id", "start", "anchor", "busy", "bytes"],
            )

    texts = documents_in(documents, unclear).join(places, "doc_id")
    parts = staged(texts.mapInArrow(cut, "doc_id long, start long, anchor long, busy boolean, bytes binary"), "passage-edges")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("anchor", ignore_index=True)
        before = group["bytes"].map(len).cumsum().groupby(group["anchor"]).transform("min")
        return pd.concat([compare_anchors(part) for _, part in group.groupby(before // SLICE)])

    def compare_anchors(group: pd.DataFrame) -> pd.DataFrame:
        data, at = text_bytes(pa.array(group["bytes"], pa.large_binary()))
        again = repeated_starts(data, at, LENGTH)
        owner = np.searchsorted(at, again, side="right") - 1
        place = again - at[owner]
        new = np.ones(len(again), bool)
        new[1:] = (np.diff(again) > 1) | (np.diff(owner) > 0)
        first = np.flatnonzero(new)
        last = np.append(first, len(again))[1:] - 1
        row, begin = owner[first], group["start"].to_numpy()
        return pd.DataFrame({"doc_id": group["doc_id"].to_numpy()[row], "start": begin[row] + place[first], "end": begin[row] + place[last] + LENGTH})

    def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE, column="bytes"):
            hashes, owner = string_hashes(*text_bytes(batch.column("bytes")))
            start = batch.column("start").to_numpy()[owner] + np.arange(len(owner)) - np.searchsorted(owner, owner)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(start), pa.array(hashes.view(np.int64))], names=["doc_id", "start", "hash"]
            )

    spans = "doc_id long, start long, end long"
    cells = max(1, parts.count() // STRETCHES_PER_TASK * 2)
    calm = parts.where("NOT busy").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(cells))).applyInPandas(compare, spans)
    single = parts.where("busy").mapInArrow(one_by_one, "doc_id long, start long, hash long")
    repeated = single.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    return calm.unionByName(single.join(repeated, "hash").selectExpr("doc_id", "start", f"start + {LENGTH} AS end"))


def copied(several: DataFrame, kinds: DataFrame) -> DataFrame:
    """The stretches that have an equal one: all but those that are alone of their kind.

    Each of the latter is looked up by its own place, so the stretches of a kind,
    however many, spread over all tasks."""
    alone = kinds.where("n = 1").select("one.doc_id", "one.start", "anchor", "whole")
    return several.join(alone, ["doc_id", "start", "anchor", "whole"], "left_anti")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end`` (bytes) of repeated strings; spans may touch and overlap."""
    found = staged(find_stretches(documents), "passage-anchors")
    summary = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1")
    summary = staged(summary.selectExpr("anchor", "low = high AS equal"), "anchor-counts")  # so that Spark can split busy anchors in the join
    several = staged(found.join(summary, "anchor"), "repeated-anchors")
    kinds = several.where("NOT equal").groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "count")).alias("one"))
    kinds = staged(kinds, "passage-kinds")
    busy = kinds.groupBy("anchor").agg((F.count("*") > STRETCHES_PER_TASK).alias("busy"))
    edges = edge_spans(documents, kinds.join(busy, "anchor").select("one.*", "anchor", "busy"))
    as_span = ("doc_id", "start", f"start + count + {LENGTH - 1} AS end")
    whole = several.where("equal").selectExpr(*as_span)
    copies = copied(several.where("NOT equal"), kinds).selectExpr(*as_span)
    return whole.unionByName(copies).unionByName(edges)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Take every repeated string of ``LENGTH`` bytes out of the texts.

    Strings are judged on the texts as given, whole and as UTF-8; they never cross
    texts. Keeps all columns and adds ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs), replacing columns of these
    names. A null text is read as empty. ``doc_id`` must be unique.
    """
    documents = documents.drop("kept", "n_bytes", "n_removed", "n_spans")
    texts = documents.select(documents["doc_id"].cast("long"), whole_text())
    spans = repeated_spans(texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans to remove"))
    spans = staged(spans, "passage-spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            data, at = text_bytes(batch.column("text").fill_null(""))
            change = np.zeros(len(data) + 1, np.int32)
            lists = batch.column(batch.num_columns - 1)
            flat = lists.flatten()
            if len(flat):
                text = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
                np.add.at(change, at[text] + flat.field("start").to_numpy(), 1)
                np.add.at(change, at[text] + flat.field("end").to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = at[:-1][at[:-1] < len(data)]
            begins[inner] = gone[inner]
            left = starts_of(~gone)[at]
            columns = [pa.array(np.diff(a)) for a in (at, at - left, starts_of(begins)[at])]
            raw = data[~gone]
            kept = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(raw)])
            names = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], kept, *columns], names=[*names, "kept", "n_bytes", "n_removed", "n_spans"])

    untouched = documents_in(documents, spans, wanted=False)
    none = F.lit(None).cast(spans.schema["spans to remove"].dataType).alias("spans to remove")
    touched = documents_in(documents, spans).join(spans, "doc_id", "left").select(*[F.col(f"`{c}`") for c in documents.columns], "spans to remove")
    schema = schema_with(documents, "kept binary, n_bytes long, n_removed long, n_spans long")
    return map_rows(untouched.select("*", none), remove, schema).unionByName(map_rows(touched, remove, schema))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what remains."""
    removed = remove_repeats(read_documents(spark, tables_dir).select("doc_id", "text"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
