"""Spelling variants against a comparison of all pairs of words. The words are made up for the test."""

import random

import pytest

from shopstream.llm.spelling_variants import frequent_words, near_words, spelling_variants, word_runs
from shopstream.llm.word_index import WordIndex


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def some_words(seed: int, letters: str, most: int, longest: int) -> list[str]:
    pick = random.Random(seed)
    return sorted({"".join(pick.choice(letters) for _ in range(pick.randint(1, longest))) for _ in range(most)})


@pytest.mark.parametrize("seed", range(20))
def test_index_finds_all_words_within_one_edit_of_a_shared_end(seed):
    words = some_words(seed, "abé", 40, 7)
    searched = [*words, "zab", "aab"]
    exact = [random.Random(seed).randint(0, len(w)) for w in searched]
    found = {(i, j) for a, b in WordIndex(words).one_edit_apart(searched, exact) for i, j in zip(a.tolist(), b.tolist(), strict=True)}
    expected = {
        (i, j)
        for i, (w, e) in enumerate(zip(searched, exact, strict=True))
        for j, v in enumerate(words)
        if v.endswith(w[len(w) - e :]) and len(v) >= e and one_edit(w[: len(w) - e], v[: len(v) - e])
    }
    assert found == expected


def expected_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: vs[0] for w, vs in near.items() if vs and counts[vs[0]] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("rows_per_index", [100_000, 25])
def test_variants_equal_all_pairs(spark, rows_per_index):
    """With few rows to an index, groups that share a half are split."""
    pick = random.Random(3)
    counts = {w: pick.choice([1, 2, 5, 30, 200, 1000]) for w in some_words(5, "abc", 150, 6)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling_variants(words, rows_per_index=rows_per_index).collect()} == expected_variants(counts)


def test_long_words_and_chains_of_forms(spark):
    long = "ab" * 3000
    counts = {long: 900, long[1:]: 100, long[2:]: 10, "other": 3}
    words = spark.createDataFrame([*counts.items(), (None, 5), ("", 7), ("nocount", None)], "word string, n long")
    assert {tuple(r) for r in spelling_variants(words).collect()} == expected_variants(counts)


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert near_words(spark.createDataFrame([("alone", 1)], "word string, n long")).count() == 0


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("Élan vital, ÉLAN x-ray 7th",), ("",), (None,)], "text string")
    assert [r[0] for r in texts.select(word_runs(texts["text"])).collect()] == [["Élan", "vital", "Élan", "x", "ray", "th"], [], []]
    words = spark.createDataFrame([("grandes",)] * 5 + [("grands",)] * 4 + [("petit",)] * 9 + [(None,)], "word string")
    assert [tuple(r) for r in frequent_words(words).collect()] == [("grandes", 5)]
