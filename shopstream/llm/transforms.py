"""Repeated strings from Burrows-Wheeler transforms that are merged, not sorted anew.

The transform of a shard of texts lists, for every suffix in sorted order, the
symbol before it. Given the transforms of several shards, the sorted order of all
their suffixes is an interleaving of the shards' own orders. It is found by
refinement: if suffixes are interleaved by their first k symbols, then dealing out
the symbol before each one interleaves them by their first k + 1. Which suffixes
still share all their symbols comes along, so after k rounds the intervals of
suffixes with a common prefix of k symbols are known.

A symbol is a block of ``BLOCK`` bytes. There is one at every byte, and the one
after it begins ``BLOCK`` bytes later, so suffixes start at every byte while a
common prefix of many bytes takes few rounds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shopstream.llm.texts import mixed, powers, starts_of

BLOCK = 50
#: Bytes of text in a shard.
SHARD_BYTES = 1 << 17


@dataclass
class Transform:
    """A shard's suffixes in sorted order, those without symbols first: where each
    starts, and the symbol before it (-1 at the beginning of a text)."""

    starts: np.ndarray
    before: np.ndarray
    empty: int


def block_symbols(data: np.ndarray) -> np.ndarray:
    """A number for the ``BLOCK`` bytes from each byte on, equal for equal blocks; -1 where fewer are left."""
    symbols = np.full(len(data) + 1, -1, np.int64)
    if len(data) >= BLOCK:
        up, down = powers(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(mixed(np.arange(1, 257, dtype=np.uint64))[data] * up[: len(data)], out=sums[1:])
        hashes = mixed((sums[BLOCK:] - sums[:-BLOCK]) * down[: len(data) - BLOCK + 1])
        symbols[: len(hashes)] = np.unique(hashes, return_inverse=True)[1]
    return symbols


def shard_transform(symbols: np.ndarray, at: np.ndarray, first: int, last: int) -> Transform:
    """The transform of the texts ``first`` to ``last - 1``. Every text ends in
    ``BLOCK`` empty suffixes, one for each way to cut it into blocks."""
    lengths = np.diff(at[first : last + 1]) + 1
    begin = starts_of(lengths)
    row = np.arange(begin[-1])
    text = np.repeat(np.arange(last - first), lengths)
    start = row + at[first] - text
    from_begin, to_end = row - begin[text], begin[text + 1] - 1 - row
    empty = to_end < BLOCK
    ends = int(empty.sum())
    rank = np.empty(len(row), np.int64)
    rank[empty] = np.arange(ends)
    rank[~empty] = ends + np.unique(symbols[start[~empty]], return_inverse=True)[1]
    step = BLOCK
    while True:
        # A suffix that ends within ``step`` bytes has a rank of its own, whatever follows it.
        key = rank * len(row) + rank[np.minimum(row + step, len(row) - 1)]
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        if new[-1] == len(row) - 1:
            break
        rank[order] = new
        step *= 2
    before = np.where(from_begin >= BLOCK, symbols[np.maximum(start - BLOCK, 0)], -1)
    return Transform(start[order], before[order], ends)


def merged_intervals(shards: list[Transform], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' suffixes by their first ``rounds`` symbols: where each
    suffix starts, and the number of its interval of suffixes that share them all."""
    before = np.concatenate([s.before for s in shards])
    counts = [len(s.before) for s in shards]
    kind = np.uint16 if len(shards) <= 1 << 16 else np.int64
    numbers = np.arange(len(shards), dtype=kind)
    ends = np.repeat(numbers, [s.empty for s in shards])
    source = np.concatenate([ends, np.repeat(numbers, [n - s.empty for n, s in zip(counts, shards, strict=True)])])
    interval = np.zeros(len(source), np.int64)
    row = np.empty(len(source), np.int64)
    for _ in range(rounds):
        row[np.argsort(source, kind="stable")] = np.arange(len(source))
        symbol = before[row]
        follows = np.flatnonzero(symbol >= 0)
        order = follows[np.argsort(symbol[follows], kind="stable")]
        new = np.ones(len(source), bool)
        new[len(ends) + 1 :] = (np.diff(symbol[order]) != 0) | (np.diff(interval[order]) != 0)
        source = np.concatenate([ends, source[order]])
        interval = np.cumsum(new)
    row[np.argsort(source, kind="stable")] = np.arange(len(source))
    return np.concatenate([s.starts for s in shards])[row], interval


def repeated_starts(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Where strings of ``length`` bytes start that lie within a text and start at
    another place too, in order. ``length`` is a multiple of ``BLOCK``; text ``i``
    is ``data[at[i]:at[i + 1]]``."""
    if length % BLOCK:
        raise ValueError(f"length must be a multiple of {BLOCK}")
    if len(data) < length:
        return np.zeros(0, np.int64)
    symbols = block_symbols(data)
    cuts = np.unique(np.append(np.searchsorted(at, np.arange(0, len(data), SHARD_BYTES)), len(at) - 1))
    cuts = np.unique(np.append(0, cuts))
    shards = [shard_transform(symbols, at, a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    starts, interval = merged_intervals(shards, length // BLOCK)
    return np.sort(starts[np.bincount(interval)[interval] > 1])
