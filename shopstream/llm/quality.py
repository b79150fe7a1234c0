"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and those of its neighbours say how
likely, and the chain makes neighbouring lines prefer the same label. The
probability that each line is good (the forward-backward marginal), weighted by
the line's length, gives the document's score.

The field is learned from documents with a quality label, each line taking its
document's. With two labels the forward and backward messages are single
log-odds, so one pass over line numbers serves all documents of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.language import fold
from shopstream.llm.texts import map_rows, read_documents, run_hashes, schema_with, slices, starts_of, text_bytes, whole_text

#: The field is learned on this many labelled documents at most, cut into chains of so many lines.
TRAINING_DOCUMENTS = 3_000
TRAINING_LINES = 32
#: A document with more lines takes part with this many, in chains spread evenly over its text.
LINES_PER_DOCUMENT = 256
STEPS = 120
ACCEPTED = 0.7
#: Features of a line by itself.
FEATURES = 8
EXAMPLE = ["doc_id", "quality", "lines"]


def line_features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the lines' lengths, and where each text's lines start.
    A text without a line break, the empty one too, is one line."""
    breaks = np.flatnonzero(data == 10) + 1
    per_text = 1 + np.diff(np.searchsorted(breaks, at, side="right") if len(breaks) else np.zeros(len(at), np.int64))
    first = starts_of(per_text)
    starts = np.sort(np.concatenate([at[:-1], breaks]), kind="stable")
    ends = np.append(starts[1:], len(data))

    def per_line(flags: np.ndarray) -> np.ndarray:
        sums = starts_of(flags)
        return (sums[ends] - sums[starts]).astype(float)

    kinds = np.zeros(256, np.uint8)
    kinds[65:91], kinds[97:123], kinds[128:], kinds[48:58] = 1, 2, 2, 3
    kinds[[9, 10, 13, 32]], kinds[[ord(c) for c in ".,;:'\"-?()"]] = 5, 4
    kind = kinds[data]
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] <= 0x9E)
    length, capital = per_line(kind != 5), per_line((kind == 1) | accented)
    letters, digits = per_line((kind == 1) | (kind == 2)), per_line(kind == 3)
    signs = per_line((kind == 0))
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = (kind[1:] == 5) != (kind[:-1] == 5)
    edge[at] = True
    edge = np.flatnonzero(edge)
    word, word_end = edge[:-1], edge[1:]
    real = kind[word] != 5
    word, word_end = word[real], word_end[real]
    hashes = run_hashes(data, word, word_end)
    again = np.zeros(len(data), bool)
    again[word[1:]] = hashes[1:] == hashes[:-1]
    begins = np.zeros(len(data), bool)
    begins[word] = True
    words, repeated = per_line(begins), per_line(again)
    some = np.maximum(1, length)
    features = np.stack(
        [
            capital / np.maximum(1, letters),
            signs / some,
            np.minimum(1, 5 * signs / some),
            digits / some,
            repeated / np.maximum(1, words),
            length / np.maximum(1, words) / 10,
            np.log1p(length) / 5,
            (length == 0).astype(float),
        ],
        axis=1,
    )
    return features, 1 + length, first


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it in its text, and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[first[:-1]] = after[first[1:] - 1] = 0
    return np.hstack([features, before, after, np.ones((len(features), 1))])


def messages(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward log-odds (with the line's own score) and backward ones (without) of every line.

    ``moves[i, j]``: the exponential of the weight for label j after label i.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    start, counts = first[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), side="left")
    forward, backward = scores.copy(), np.zeros_like(scores)
    for step in range(1, len(active)):
        line = start[: active[step]] + step
        odds = np.exp(np.clip(forward[line - 1], -50, 50))
        forward[line] += np.log((odds * moves[1, 1] + moves[0, 1]) / (odds * moves[1, 0] + moves[0, 0]))
    for step in range(len(active) - 1, 0, -1):
        line = start[: active[step]] + step
        odds = np.exp(np.clip(scores[line] + backward[line], -50, 50))
        backward[line - 1] = np.log((odds * moves[1, 1] + moves[1, 0]) / (odds * moves[0, 1] + moves[0, 0]))
    return forward, backward


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class LineField:
    """The learned weights, and the line through the mean marginal's log-odds that calibrates a document's score."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def mean_good(self, features: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log-odds of each text's length-weighted share of good lines."""
        forward, backward = messages(with_neighbours(features, first) @ self.weights, first, np.exp(self.moves))
        good = starts_of_floats(lengths * logistic(forward + backward))
        share = np.diff(good[first]) / np.diff(starts_of_floats(lengths)[first])
        share = np.clip(share, 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def score(self, features: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
        return logistic(self.slope * self.mean_good(features, lengths, first) + self.shift)


def starts_of_floats(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0.0], np.cumsum(values)])


def lines_to_learn(lines: int) -> np.ndarray:
    """Which lines of a document take part in learning."""
    if lines <= LINES_PER_DOCUMENT:
        return np.arange(lines)
    starts = np.linspace(0, lines - TRAINING_LINES, LINES_PER_DOCUMENT // TRAINING_LINES).astype(int)
    return (starts[:, None] + np.arange(TRAINING_LINES)).ravel()


def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the ``text`` of labelled documents into ``lines``: for each, its features and length as doubles."""
    for batch in slices(batches):
        features, lengths, first = line_features(*text_bytes(batch.column("text")))
        rows = np.hstack([features, lengths[:, None]])
        lines = [rows[a + lines_to_learn(b - a)].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(lines, pa.binary())], EXAMPLE)


def learn(lines: list[bytes], quality: np.ndarray) -> LineField:
    """Fit the field to labelled documents (``examples``) by gradient ascent on the likelihood of their lines' labels."""
    parts = [np.frombuffer(part).reshape(-1, FEATURES + 1) for part in lines]
    features, lengths = np.split(np.concatenate(parts), [FEATURES], axis=1)
    lengths, first = lengths.ravel(), starts_of(np.array([len(part) for part in parts]))
    cut = np.unique(np.concatenate([first, *[np.arange(a, b, TRAINING_LINES) for a, b in zip(first[:-1], first[1:], strict=True)]]))
    label = np.repeat(quality, np.diff(first)).astype(float)
    rows = with_neighbours(features, first)
    inner = np.ones(len(label), bool)
    inner[cut[:-1]] = False
    later = np.flatnonzero(inner)
    observed = np.histogram2d(label[later - 1], label[later], bins=[[-0.5, 0.5, 1.5]] * 2)[0]
    weights, moves = np.zeros(rows.shape[1]), np.zeros((2, 2))
    parameters = np.zeros(len(weights) + 4)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        scores = rows @ weights
        forward, backward = messages(scores, cut, np.exp(moves))
        slope = rows.T @ (label - logistic(forward + backward)) / len(label)
        ahead = np.exp(np.clip(forward[later - 1], -50, 50)), np.exp(np.clip(scores[later] + backward[later], -50, 50))
        pair = np.stack([np.exp(moves[i, j]) * ahead[0] ** i * ahead[1] ** j for i in (0, 1) for j in (0, 1)])
        expected = (pair / pair.sum(axis=0)).sum(axis=1)
        gradient = np.concatenate([slope, (observed.ravel() - expected) / len(label)]) - 1e-4 * parameters
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, moves = parameters[:-4], parameters[-4:].reshape(2, 2)
    field = LineField(weights, moves)
    odds = field.mean_good(features, lengths, first)
    fit = np.array([1.0, 0.0])
    inputs = np.stack([odds, np.ones_like(odds)], axis=1)
    for _ in range(25):
        guess = logistic(inputs @ fit)
        curve = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + 0.01 * np.eye(2)
        fit = fit + np.linalg.solve(curve, inputs.T @ (quality - guess) - 0.01 * (fit - [1.0, 0.0]))
    field.slope, field.shift = max(0.0, float(fit[0])), float(fit[1])
    return field


def learn_from(documents: DataFrame, labels: DataFrame) -> LineField:
    """Learn from ``labels`` (``doc_id, quality`` 0 or 1): ``TRAINING_DOCUMENTS`` of
    them at most, whatever their number. Only features of their lines leave the tasks that
    read them, ``LINES_PER_DOCUMENT`` a document at most. Without any, every text scores one half."""
    labelled = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    labelled = documents.select("doc_id", whole_text()).join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    schema = schema_with(labelled.select("doc_id", "quality"), "lines binary")
    rows = map_rows(labelled, examples, schema).orderBy("doc_id").toPandas()
    if not len(rows):
        return LineField(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)))
    return learn(rows["lines"].tolist(), rows["quality"].to_numpy())


def score_quality(documents: DataFrame, field: LineField) -> DataFrame:
    """Score every whole ``text``: adds ``score`` (0 to 1, higher is better) and
    ``predicted`` (1 from a score of ``ACCEPTED``).

    All columns of ``documents`` are kept, but for ones named ``score`` or
    ``predicted``, which are replaced. A null text scores as the empty one.
    """
    documents = documents.drop("score", "predicted")
    shared = documents.sparkSession.sparkContext.broadcast(field)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column="text"):
            scores = shared.value.score(*line_features(*text_bytes(batch.column("text").fill_null(""))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= ACCEPTED).astype(np.int32))],
                names=[*batch.schema.names, "score", "predicted"],
            )

    return map_rows(documents, score, schema_with(documents, "score double, predicted int"))


def held_out() -> Column:
    return fold(4) == 2


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels outside the held-out quarter."""
    documents = read_documents(spark, tables_dir)
    field = learn_from(documents, read_documents(spark, tables_dir, "labels").where(~held_out()))
    scored = score_quality(documents.select("doc_id", whole_text()), field)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
