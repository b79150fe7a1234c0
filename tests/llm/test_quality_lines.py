"""Line marginals against all labellings, and learning from a text with very many lines. Texts are made up."""

from __future__ import annotations

from itertools import product

import numpy as np

from shopstream.llm import quality


def test_marginals_equal_those_of_all_labellings():
    draw = np.random.default_rng(3)
    first = np.array([0, 1, 6, 9])
    scores, moves = draw.normal(size=9), draw.normal(size=(2, 2))
    forward, backward = quality.messages(scores, first, np.exp(moves))
    for a, b in zip(first[:-1], first[1:]):
        good, total = np.zeros(b - a), 0.0
        for labels in product((0, 1), repeat=int(b - a)):
            weight = np.exp(scores[a:b] @ labels + sum(moves[i, j] for i, j in zip(labels, labels[1:])))
            good, total = good + weight * np.array(labels), total + weight
        assert np.allclose(quality.logistic(forward + backward)[a:b], good / total)


def test_lines_of_long_documents(spark):
    assert [len(quality.lines_to_learn(n)) for n in (1, 256, 257, 10**6)] == [1, 256, 256, 256]
    assert all(len({*quality.lines_to_learn(n).tolist()}) == min(n, 256) for n in range(1, 700))
    assert quality.lines_to_learn(10**6)[-1] == 10**6 - 1
    prose, junk = "A calm line of plain words, as people write them.\n", "$$$ BUY ### NOW ### 999 !!!\n"
    rows = [(1, prose * 200_000, 1), (2, junk * 300_000, 0), *[(i, prose * i, 1) for i in range(3, 20)], *[(i, junk * i, 0) for i in range(20, 40)]]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = quality.learn_from(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    assert {r["doc_id"]: r["predicted"] for r in quality.score_quality(table, field).collect()} == {i: label for i, _, label in rows}
