"""An FM-index over a set of words, which finds words within one edit of others.

The words lie one after the other, each behind a delimiter. All suffixes that begin
with the same letters form one interval of their sorted order, and the letters in
front of them (the Burrows-Wheeler transform) tell how an interval shrinks when one
more letter is put in front. A word is thus found from its end to its start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words searched for at a time, which bounds the memory of their open intervals.
SEARCHED_TOGETHER = 10_000


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All words' code points in one array, and where each word ends."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.cumsum([len(w) for w in words], dtype=np.int64)


def suffix_order(text: np.ndarray, delimiters: int) -> np.ndarray:
    """The positions of ``text`` in the order of their suffixes, by doubling the
    compared length. Zeros are delimiters; an earlier one counts as smaller."""
    rank = text.astype(np.int64) + delimiters
    rank[text == 0] = np.arange(delimiters)
    length, size = 1, len(text)
    while True:
        after = np.zeros(size, np.int64)
        after[: size - length] = rank[length:] + 1
        pairs = rank * (max(size, int(rank.max(initial=0))) + 2) + after
        order = np.argsort(pairs, kind="stable")
        steps = np.concatenate([[0], np.diff(pairs[order]) > 0])
        rank[order] = np.cumsum(steps)
        length *= 2
        if length >= size or rank[order[-1]] == size - 1:
            return order


class WordIndex:
    """Different words, none empty, to be searched."""

    def __init__(self, words: list[str]):
        letters, ends = code_points(words)
        self.alphabet = np.unique(letters)
        text = np.insert(np.searchsorted(self.alphabet, letters) + 1, ends, 0)
        order = suffix_order(text, len(words))
        self.size, self.words = len(text), len(words)
        self.before = text[order - 1]
        by_letter = np.argsort(self.before, kind="stable")
        #: One number for each letter and place where it stands in front of a suffix, sorted.
        self.places = self.before[by_letter] * (self.size + 1) + by_letter
        word_of = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0) + 1)
        self.begun = word_of[order[by_letter[: len(words)]]]

    def codes(self, letters: np.ndarray) -> np.ndarray:
        """The letters' numbers in this index; those it lacks get one that matches nothing."""
        found = np.searchsorted(self.alphabet, letters)
        known = self.alphabet[np.minimum(found, len(self.alphabet) - 1)] == letters
        return np.where(known, found, len(self.alphabet)) + 1

    def with_letter(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals once ``letter`` is put in front."""
        first = letter * (self.size + 1)
        return np.searchsorted(self.places, first + low), np.searchsorted(self.places, first + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which letters can be put in front: numbers of intervals, and letters."""
        sigma, width = len(self.alphabet), high - low
        narrow, wide = np.flatnonzero(width <= sigma), np.flatnonzero(width > sigma)
        widths = width[narrow]
        inside = np.arange(widths.sum()) + np.repeat(low[narrow] - (np.cumsum(widths) - widths), widths)
        seen = np.unique(np.repeat(narrow, widths) * (sigma + 1) + self.before[inside])
        seen = seen[seen % (sigma + 1) > 0]
        return (
            np.concatenate([seen // (sigma + 1), np.repeat(wide, sigma)]),
            np.concatenate([seen % (sigma + 1), np.tile(np.arange(1, sigma + 1), len(wide))]),
        )

    def one_edit_apart(self, words: list[str], exact: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of numbers: of ``words``, and of indexed words that differ by exactly
        one inserted, deleted or replaced letter and share the last ``exact`` letters."""
        for first in range(0, len(words), SEARCHED_TOGETHER):
            found = self._search(words[first : first + SEARCHED_TOGETHER], exact[first : first + SEARCHED_TOGETHER])
            yield found // self.words + first, found % self.words

    def _search(self, words: list[str], exact: list[int]) -> np.ndarray:
        letters, ends = code_points(words)
        letters = self.codes(letters)
        lengths = np.diff(ends, prepend=0)
        starts, free = ends - lengths, lengths - np.array(exact, np.int64)
        # An open search: word, letters left, interval, and whether its one edit is made.
        open_ = np.stack([np.arange(len(words)), lengths, 0 * ends, 0 * ends + self.words, 0 * ends])
        pairs = [np.zeros(0, np.int64)]
        while open_.shape[1]:
            word, left, low, high, edited = open_
            ended = (left == 0) & (edited == 1)
            a, b = self.with_letter(0 * low[ended], low[ended], high[ended])
            pairs.append(word[ended][a < b] * self.words + self.begun[a[a < b]])

            more = left > 0
            word_, left_ = word[more], left[more] - 1
            a, b = self.with_letter(letters[starts[word_] + left_], low[more], high[more])
            onward = [np.stack([word_, left_, a, b, edited[more]])]

            branching = open_[:, (edited == 0) & (left <= free[word])]
            onward.append((branching + np.array([[0], [-1], [0], [0], [1]]))[:, branching[1] > 0])
            which, letter = self.letters_before(branching[2], branching[3])
            word, left, low, high, _ = branching[:, which]
            a, b = self.with_letter(letter, low, high)
            onward.append(np.stack([word, left, a, b, 0 * a + 1]))
            other = (left > 0) & (letters[np.maximum(starts[word] + left - 1, 0) % max(1, len(letters))] != letter)
            onward.append(np.stack([word, left - 1, a, b, 0 * a + 1])[:, other])
            open_ = np.concatenate(onward, axis=1)
            open_ = open_[:, open_[2] < open_[3]]
        return np.unique(np.concatenate(pairs))
