"""Documents whose word sequences are nearly the same.

Two texts are linked if at least ``SIMILARITY`` of all the runs of five words in
either are in both. Candidates come from MinHash signatures in bands: every text has
``TREES`` signatures of its own, and texts are candidates if the first values of one
of them agree. How many values depends on the similarity asked for: as many as let a
pair at that similarity agree in some band with probability ``RECALL``. The candidates
are then compared exactly.

Equal texts count as one with a weight. Texts that candidate links connect are
compared in tiles of bounded size, so a large group spreads over many tasks and
its pairs are counted without being written out. Every text is sent once for each
tile of its group, so tiles are as large as a task's memory lets them be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.repeats import documents_in
from shopstream.llm.staging import staged
from shopstream.llm.texts import mixed, read_documents, run_hashes, slices, starts_of, text_bytes, whole_text

RUN_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
TREES = 32
LONGEST_PREFIX = 12
#: The most texts, and runs of words in them, of one tile. A task compares two tiles.
TILE_TEXTS = 1_024
TILE_RUNS = 1_000_000
#: Texts of small groups that one task gets together.
TEXTS_PER_CELL = 256
#: Columns of a tile's matrix of texts and runs that are multiplied at once.
MATRIX_COLUMNS = 8_192
#: First characters, and those after the last, of scripts written without blanks: Thai to Burmese, Khmer, kana, Chinese.
UNSPACED = np.array([0x0E00, 0x10A0, 0x1780, 0x1800, 0x3040, 0x3100, 0x3400, 0x4DC0, 0x4E00, 0xA000, 0xF900, 0xFB00, 0x20000, 0x40000])
#: The same for their punctuation.
MARKS = np.array([0x3000, 0x3040, 0xFF01, 0xFF10, 0xFF1A, 0xFF21, 0xFF3B, 0xFF41, 0xFF5B, 0xFF66])


def split_unspaced(data: np.ndarray, inside: np.ndarray, first: np.ndarray) -> None:
    """Make each character of scripts without blanks a word, and leave out their punctuation.
    ``inside`` tells which bytes belong to words, ``first`` where a new word starts in any case."""
    at = np.flatnonzero(data >= 0xE0)
    if len(at) == 0:
        return
    wide = (data[at] >= 0xF0).astype(np.int64)
    code = data[at].astype(np.int64) & np.where(wide, 7, 15)
    for step in (1, 2):
        code = code << 6 | data[at + step] & 63
    code = np.where(wide, code << 6 | data[at + 2 + wide] & 63, code)
    alone = np.searchsorted(UNSPACED, code, side="right") % 2 == 1
    first[at[alone]] = first[(at + 3 + wide)[alone]] = True
    marks = at[np.searchsorted(MARKS, code, side="right") % 2 == 1]
    for step in range(3):
        inside[marks + step] = False


def prefix_length(similarity: float, recall: float = RECALL) -> int:
    """The longest prefix that still finds pairs of this similarity with this probability."""
    for length in range(LONGEST_PREFIX, 0, -1):
        if 1 - (1 - similarity**length) ** TREES >= recall:
            return length
    return 1


def word_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's runs of words, in order, and where each text's start.

    Words are runs of letters and digits in lower case, and single characters in
    scripts without blanks. A text of fewer words than
    a run has one hash for all of them; a text without words one for its characters.
    """
    data, at = text_bytes(pc.utf8_lower(texts))
    table = np.zeros(256, bool)
    table[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    split_unspaced(data, inside[1:-1], first)
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    words = run_hashes(data, starts, ends)
    at_word = np.searchsorted(starts, at)
    counts = np.diff(at_word)
    runs = np.maximum(1, counts - RUN_WORDS + 1)
    out = starts_of(runs)
    text = np.repeat(np.arange(len(runs)), runs)
    begin = at_word[text] + np.arange(len(text)) - out[text]
    hashes = run_hashes(words, begin, np.minimum(begin + RUN_WORDS, at_word[text + 1]))
    blank = np.flatnonzero(counts == 0)
    hashes[out[blank]] = run_hashes(data, at[blank], at[blank + 1])
    return hashes, out


def signatures(hashes: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """One number per text and tree: the hash of the first ``depth`` values of its signature there."""
    factors = np.random.default_rng(11).integers(1 << 31, dtype=np.uint32, size=(TREES, LONGEST_PREFIX)) * 2 + 1
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    prefixes = np.zeros((len(at) - 1, TREES), np.uint64)
    for tree in range(TREES):
        for level in range(depth):
            least = np.minimum.reduceat(short * factors[tree, level], at[:-1])
            prefixes[:, tree] = mixed(prefixes[:, tree] + least + np.uint64(level + 1))
    return prefixes


def described(documents: DataFrame, similarity: float) -> DataFrame:
    """``doc_id``, two hashes that equal texts share, the text's number of runs of words,
    and its prefix in every tree."""
    depth = prefix_length(similarity)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, at = word_runs(batch.column("text"))
            both = [np.add.reduceat(mixed(hashes ^ np.uint64(salt)), at[:-1]).view(np.int64) for salt in (1, 2)]
            prefixes = signatures(hashes, at, depth).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at), dtype=np.int32) * TREES), pa.array(prefixes.ravel()))
            columns = [batch.column("doc_id"), *map(pa.array, [*both, np.diff(at)]), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "h1", "h2", "runs", "prefixes"])

    rows = documents.select(documents["doc_id"].cast("long"), whole_text())
    return rows.mapInArrow(describe, "doc_id long, h1 long, h2 long, runs long, prefixes array<long>")


def shared_runs(sets: list[np.ndarray]) -> np.ndarray:
    """How many runs each two texts have in common."""
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, run, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[run] > 1
    number = np.cumsum(times > 1) - 1
    text, run = text[common], number[run[common]]
    order = np.argsort(run, kind="stable")
    text, run = text[order], run[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(run[-1]) + 1 if len(run) else 0, MATRIX_COLUMNS):
        a, b = np.searchsorted(run, [first, first + MATRIX_COLUMNS])
        matrix = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        matrix[text[a:b], run[a:b] - first] = 1
        shared += matrix @ matrix.T
    return shared


def compared(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """The links among the texts of one tile, or between those of two: each text's
    number of linked documents, and the least text that these links connect it to."""
    sets = [np.frombuffer(s, np.uint64) for s in group["runs"]]
    sizes = np.array([len(s) for s in sets])
    shared = shared_runs(sets)
    linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6
    np.fill_diagonal(linked, False)
    side = group["side"].to_numpy()
    if side.any() and not side.all():
        linked &= side[:, None] != side
    ids = group["node"].to_numpy()
    root = np.arange(len(ids))[np.argsort(np.argsort(ids, kind="stable"), kind="stable")]
    while True:
        near = np.where(linked, root, len(ids)).min(axis=1)
        new = np.minimum(root, near)
        if (new == root).all():
            break
        root = new
    found = linked.any(axis=1)
    to = np.sort(ids)[root]
    return pd.DataFrame({"node": ids[found], "links": (linked @ group["weight"].to_numpy())[found], "root": to[found]})


def compare_candidates(documents: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Exact links among candidates. ``members``: ``node`` (a document), ``component``
    of candidates that it belongs to, ``weight``, the number of equal documents, and
    ``runs``, that of its runs of words."""
    tiles = F.greatest(F.ceil(F.count("*") / TILE_TEXTS), F.ceil(F.sum("runs") / TILE_RUNS)).cast("int")
    sizes = members.groupBy("component").agg(tiles.alias("n"))
    small, tiles = F.col("n") <= 1, F.col("n")
    cells = F.lit(max(1, members.count() // TEXTS_PER_CELL))
    placed = members.join(sizes, "component").select(
        "node",
        "weight",
        "component",
        F.when(small, F.pmod(F.xxhash64("component"), cells)).otherwise(F.col("component")).alias("cell"),
        F.when(small, 0).otherwise(tiles).alias("tiles"),
        F.when(small, 0).otherwise(F.pmod(F.xxhash64("node"), tiles)).cast("int").alias("tile"),
    )

    def to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, at = word_runs(batch.column("text"))
            runs = [np.unique(hashes[a:b]).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(runs, pa.binary())], names=[*names, "runs"])

    # Most texts have no candidates and stay where they are.
    texts = documents_in(documents.select(documents["doc_id"].cast("long"), whole_text()), members.select(F.col("node").alias("doc_id")))
    with_runs = placed.join(texts.withColumnRenamed("doc_id", "node"), "node").mapInArrow(
        to_runs, "node long, weight long, component long, cell long, tiles int, tile int, runs binary"
    )
    other = F.explode(F.when(F.col("tiles") == 0, F.array(F.lit(0))).otherwise(F.expr("sequence(0, greatest(tiles, 1) - 1)")))
    dealt = with_runs.select("*", other.alias("other")).selectExpr(
        "*", "least(tile, other) AS low", "greatest(tile, other) AS high", "tile > other AS side"
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([compared(g, similarity) for _, g in group.groupby("component") if len(g) > 1] or [pd.DataFrame({"node": [], "links": [], "root": []})])

    return dealt.groupBy("cell", "tiles", "low", "high").applyInPandas(compare, "node long, links long, root long")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents by near-equal texts.

    Returns ``doc_id, class_id, n_links``, one row per document: documents that
    links connect have the same ``class_id``, the least ``doc_id`` among them, and
    ``n_links`` counts the other documents whose texts are similar enough, equal
    ones included. A null text is read as empty; texts without words are alike only
    if they are equal.
    """
    rows = staged(described(documents, similarity), "text-signatures")
    texts = staged(rows.groupBy("h1", "h2").agg(F.min("doc_id").alias("node"), F.count("*").alias("weight"), F.first("runs").alias("runs"), F.first("prefixes").alias("prefixes")), "distinct-texts")
    prefixes = texts.select("node", F.posexplode("prefixes").alias("tree", "prefix"))
    first = prefixes.groupBy("tree", "prefix").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = connected_components(prefixes.join(first, ["tree", "prefix"]).select("node", "first"))
    members = staged(candidates.join(texts.select("node", "weight", "runs"), "node"), "candidates")
    links = staged(compare_candidates(documents, members, similarity), "links")
    classes = connected_components(links.select("node", "root"))
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        rows.select("doc_id", "h1", "h2")
        .join(texts.drop("prefixes", "runs"), ["h1", "h2"])
        .join(totals, "node", "left")
        .join(classes, "node", "left")
        .select(
            "doc_id",
            F.coalesce("component", "node").alias("class_id"),
            (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates(read_documents(spark, tables_dir))
