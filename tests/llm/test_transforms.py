"""Repeated strings from merged transforms against a count of all strings. The texts are made up here."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from shopstream.llm import transforms

LENGTH = 2 * transforms.BLOCK


def made_texts(rng: np.random.Generator) -> list[bytes]:
    """Slices of one text, runs of one letter, unrelated texts, short and empty ones."""
    base = rng.integers(97, 99, 400).astype(np.uint8)
    texts = []
    for kind in rng.integers(0, 4, rng.integers(1, 14)):
        size, start = rng.integers(0, 300), rng.integers(0, 200)
        texts.append((np.full(size, 97, np.uint8), rng.integers(97, 123, size).astype(np.uint8), base[start : start + size], base)[kind].tobytes())
    return texts


@pytest.mark.parametrize("shard_bytes", [100, 700, 1 << 17])
def test_repeated_starts_equal_all_strings(monkeypatch, shard_bytes):
    monkeypatch.setattr(transforms, "SHARD_BYTES", shard_bytes)
    rng = np.random.default_rng(shard_bytes)
    for _ in range(40):
        texts = made_texts(rng)
        at = np.cumsum([0, *map(len, texts)])
        strings = {at[i] + p: t[p : p + LENGTH] for i, t in enumerate(texts) for p in range(len(t) - LENGTH + 1)}
        times = collections.Counter(strings.values())
        found = transforms.repeated_starts(np.frombuffer(b"".join(texts), np.uint8), at, LENGTH)
        assert found.tolist() == [p for p, s in strings.items() if times[s] > 1]


def test_length_must_be_whole_blocks():
    with pytest.raises(ValueError, match="multiple"):
        transforms.repeated_starts(np.zeros(500, np.uint8), np.array([0, 500]), transforms.BLOCK + 1)
