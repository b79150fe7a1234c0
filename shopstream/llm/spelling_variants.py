"""Grouping spelling variants: rare words one edit away from a much commoner one.

Two words within one edit share their first or their second half. So each word is
filed under its halves, and every group of words with a common half is searched by
itself: the half must match exactly, and one error is allowed across the other half.
The searches run on FM-indexes (``shopstream.llm.word_index``), one over the words as
they are, for common second halves, and one over the reversed words.

Groups that are too large for one index are dealt over several, each of which gets
all of the group's searches. No pair of words is compared unless a search finds it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.staging import staged
from shopstream.llm.word_index import WordIndex

#: Runs of letters: A to Z, a to z and the Latin letters with accents.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Rows of one task; a word gives about four. A larger group of words is split.
ROWS_PER_INDEX = 100_000
#: A word is a variant of one that occurs at least this many times as often.
TIMES_AS_OFTEN = 5


def word_runs(text: Column) -> Column:
    """All words of a text in order, with A to Z in lower case; null gives none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.regexp_extract_all(lowered, F.lit(f"({LETTERS})"), F.lit(1))


def frequent_words(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n`` for the words of the column ``word`` that are long and frequent enough."""
    long_enough = words.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def filed_by_halves(words: DataFrame) -> DataFrame:
    """Every word under each half that a word within one edit may share with it.

    ``letters`` ends with the shared half; ``exact`` is that half's length in the
    word's own search, and null in the rows where the word can only be found.
    """
    rows = []
    for backwards, letters in ((True, "reverse(word)"), (False, "word")):
        own = f"(length(word) + {int(not backwards)}) DIV 2"
        for shift in (-1, 0, 1):
            half = f"(length(word) + {int(not backwards) + shift}) DIV 2"
            exact = f"CAST(IF({half} = {own}, {own}, NULL) AS INT)"
            rows.append(f"struct({backwards} AS backwards, right({letters}, CAST({half} AS INT)) AS half, {exact} AS exact)")
    return words.select("word", "n", F.expr(f"inline(array_distinct(array({', '.join(rows)})))"))


def dealt_over_indexes(filed: DataFrame, rows_per_index: int) -> DataFrame:
    """Number the indexes that a large group is dealt over; its searches go to each."""
    large = filed.groupBy("backwards", "half").agg(F.ceil(F.count("*") / rows_per_index).alias("parts")).where("parts > 1")
    # At most one row for every rows_per_index rows, so small enough for all executors.
    rows = filed.join(F.broadcast(large), ["backwards", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    home = F.pmod(F.xxhash64("word"), "parts")
    parts = F.when(F.col("exact").isNull(), F.array(home)).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return rows.select("*", home.alias("home"), F.explode(parts).alias("part"))


def found_in(backwards: bool, rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """The pairs that the searches among a task's rows find."""
    rows = rows.filter(pc.equal(rows["backwards"], backwards))
    words, counts, exact = (rows[c].to_pylist() for c in ("word", "n", "exact"))
    homes = [a == b for a, b in zip(rows["home"].to_pylist(), rows["part"].to_pylist(), strict=True)]
    indexed = {w: n for w, n, home in zip(words, counts, homes, strict=True) if home}
    searched = {w: e for w, e in zip(words, exact, strict=True) if e is not None}
    if not indexed or not searched:
        return
    step = -1 if backwards else 1
    near, near_n, word = list(indexed), list(indexed.values()), list(searched)
    index = WordIndex([w[::step] for w in near])
    for a, b in index.one_edit_apart([w[::step] for w in word], list(searched.values())):
        yield pa.RecordBatch.from_pydict({
            "word": pa.array([word[i] for i in a.tolist()], pa.string()),
            "near": pa.array([near[i] for i in b.tolist()], pa.string()),
            "near_n": pa.array([near_n[i] for i in b.tolist()], pa.int64()),
        })


def near_words(words: DataFrame, rows_per_index: int = ROWS_PER_INDEX) -> DataFrame:
    """``word, near, near_n`` for all words within exactly one inserted, deleted or
    replaced code point, both ways round; a pair may come twice."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            rows = pa.Table.from_batches(batches)
            for backwards in (True, False):
                yield from found_in(backwards, rows)

    dealt = dealt_over_indexes(filed_by_halves(words), rows_per_index)
    tasks = max(1, math.ceil(4 * words.count() / rows_per_index))
    return dealt.repartition(tasks, "backwards", "half", "part").mapInArrow(search, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms (``word, form``) ends. Each pass
    doubles the steps made, and every form is commoner than its word, so no chain is a ring."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = staged(roots.join(onward, "root", "left").select("word", "root", "further"), "spelling-roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further IS NOT NULL").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: int = TIMES_AS_OFTEN, rows_per_index: int = ROWS_PER_INDEX) -> DataFrame:
    """Group words with their commoner spellings.

    ``words`` has distinct, non-empty ``word`` and its count ``n``; other columns are
    left out, as are rows with a null. Returns ``word, form, root, n, n_near, form_n``:
    ``form`` is the commonest word within one edit (of equally common ones the first in
    code-point order) if it occurs at least ``times`` as often, else null; ``root`` is the
    last word reached from form to form, or the word itself. No words give no rows.
    """
    words = staged(words.select("word", F.col("n").cast("long")).where("word > '' AND n IS NOT NULL"), "spelling-words")
    none = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    pairs = none.unionByName(near_words(words, rows_per_index), allowMissingColumns=True)
    # A word has few neighbours: at most one for each letter at each of its places.
    groups = pairs.groupBy("word").agg(
        F.max("n").alias("n"),
        F.collect_set(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near"))).alias("near"),
    )
    best = F.array_min("near")
    has_form = -best["less"] >= times * F.col("n")
    found = staged(groups.select(
        "word", F.when(has_form, best["near"]).alias("form"), "n", F.size("near").cast("long").alias("n_near"),
        F.when(has_form, -best["less"]).alias("form_n"),
    ), "spelling-forms")
    rooted = found.join(last_forms(found.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
