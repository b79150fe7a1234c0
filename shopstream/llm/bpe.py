"""Byte-pair encoding and decoding of whole corpora.

A short word is held as a row of parts with a row of ranks between neighbouring
parts. The encoder looks for the least rank, deletes that boundary and looks up
the ranks of the new neighbours, until no pair of neighbours can merge. Words of
one length are handled together, as rows of one matrix. Words longer than
``LONG_WORD`` bytes take a heap instead, so that their time does not grow with
the square of their length.

Texts repeat their words, so each slice of a batch is split at blanks, which no
token crosses, and only the distinct pieces are encoded.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from shopstream.llm.texts import as_strings, gather, read_documents, slices, starts_of, text_bytes, whole_text

LONG_WORD = 128
NO_RANK = np.iinfo(np.int32).max
KNOWN_PIECES = 100_000
#: Bytes of text encoded at a time; larger slices repeat more words but take more memory.
SLICE = 1 << 19
NOTHING_KNOWN = (pa.array([], pa.large_string()), np.zeros(0, np.int32), np.zeros(0, np.int64))
#: How the two kinds of vocabulary cut texts into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORDS_LOWER = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Kinds of bytes; those of any other character are OTHER and stay with their neighbours.
OTHER, LETTER, DIGIT, MARK, BLANK, BREAK = range(6)
#: Beyond this code point the tokenizer's own splitter cuts words, as Unicode tables differ between libraries.
LATIN = "ɏ"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the rest for code points from 256."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return [chr(b) if b in own else chr(256 + others.index(b)) for b in range(256)]


def byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of each byte. Two-byte letters of Latin-1 count as letters; the
    apostrophe and the signs that enclose special tokens are left to the pattern."""
    table = np.zeros(256, np.uint8)
    for kind, members in (
        (LETTER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
        (DIGIT, b"0123456789"),
        (MARK, b'!"#$%&()*+,-./:;=?@[\\]^_`{}~'),
        (BLANK, b" "),
        (BREAK, b"\n"),
    ):
        table[list(members)] = kind
    kinds = table[data]
    lead = np.flatnonzero(data == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kinds[lead] = kinds[lead + 1] = LETTER
    return kinds


def lowered(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Letters of ASCII and Latin-1 in lower case, but for those that a combining mark may
    follow. ``at`` tells where texts start and end, as nothing follows a text's last letter."""
    alone = np.ones(len(data), bool)
    alone[:-1] = (data[1:] < 0x80) | (data[1:] == 0xC3)
    alone[at[at > 0] - 1] = True
    upper = (data >= 65) & (data <= 90) & alone
    lead = np.flatnonzero(data == 0xC3) + 1
    upper[lead] = (data[lead] <= 0x9E) & (data[lead] != 0x97) & alone[lead]
    return data + 32 * upper.astype(np.uint8)


class PairEncoder:
    """The merges of a byte-level vocabulary, applied to many words at once."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, letters = spec["model"], byte_letters()
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.tokenizer = Tokenizer.from_str(definition)
        self.lower = self.tokenizer.normalizer is not None
        self.find = regex.compile(WORDS_LOWER if self.lower else WORDS).findall
        self.known = NOTHING_KNOWN
        self.first = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + end] for c in letters], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.between = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        pairs = {}
        for rank, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            joined = a[: len(a) - len(end)] + b if end and a.endswith(end) else a + b
            pairs[vocab[a] * self.size + vocab[b]] = (rank, vocab[joined])
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()], np.int32)
        self.merged = np.empty(len(pairs), np.int32)
        for rank, token in pairs.values():
            self.merged[rank] = token
        self.byte_of = {c: b for b, c in enumerate(letters)}
        pieces = [b""] * self.size
        for token, i in vocab.items():
            pieces[i] = bytes(self.byte_of[c] for c in token.removesuffix(end) if c in self.byte_of)
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_starts = starts_of(np.array([len(p) for p in pieces]))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def encode_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and each word's number of tokens."""
        counts, found, order = np.zeros(len(lengths), np.int64), [], []
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            if n == 0:
                continue
            if n > LONG_WORD:
                for row in rows:
                    ids = self.encode_long(data[starts[row] : starts[row] + n])
                    counts[row] = len(ids)
                    found.append(ids)
                    order.append(rows[rows == row])
                continue
            raw = data[starts[rows][:, None] + np.arange(n)]
            parts = self.first[raw]
            parts[:, -1] = self.last[raw[:, -1]]
            ranks = self.pair_ranks(parts[:, :-1], parts[:, 1:])
            while len(rows):
                width = parts.shape[1]
                least = ranks.argmin(axis=1) if width > 1 else np.zeros(len(rows), np.int64)
                rank = ranks[np.arange(len(rows)), least] if width > 1 else np.full(len(rows), NO_RANK)
                done = rank == NO_RANK
                if done.any():
                    counts[rows[done]] = width
                    found.append(parts[done].ravel())
                    order.append(rows[done])
                    rows, parts, ranks, least, rank = rows[~done], parts[~done], ranks[~done], least[~done], rank[~done]
                if len(rows):
                    parts, ranks = self.merge(parts, ranks, least, self.merged[rank])
        ids = np.concatenate(found) if found else np.zeros(0, np.int32)
        rows = np.concatenate(order) if order else np.zeros(0, np.int64)
        starts = np.zeros(len(lengths), np.int64)
        starts[rows] = starts_of(counts[rows])[:-1]
        return gather(ids, starts, counts), counts

    def merge(self, parts: np.ndarray, ranks: np.ndarray, at: np.ndarray, token: np.ndarray):
        """Delete each row's boundary after part ``at`` and refresh the ranks beside it."""
        n, width = parts.shape
        row = np.arange(n)
        parts[row, at] = token
        keep = np.ones((n, width), bool)
        keep[row, at + 1] = False
        parts = parts[keep].reshape(n, width - 1)
        keep = np.ones((n, width - 1), bool)
        keep[row, at] = False
        ranks = ranks[keep].reshape(n, width - 2)
        for beside in (at - 1, at):
            has = np.flatnonzero((beside >= 0) & (beside < width - 2))
            ranks[has, beside[has]] = self.pair_ranks(parts[has, beside[has]], parts[has, beside[has] + 1])
        return parts, ranks

    def encode_long(self, word: np.ndarray) -> np.ndarray:
        """The same merges in the same order, the next one taken from a heap."""
        parts = self.first[word].tolist()
        parts[-1] = int(self.last[word[-1]])
        n = len(parts)
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        ranks = self.pair_ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(ranks) if r != NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j < 0 or parts[i] != left or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    rank = int(self.pair_ranks(np.array([parts[a]]), np.array([parts[b]]))[0])
                    if rank != NO_RANK:
                        heapq.heappush(heap, (rank, a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], np.int32)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and each text's number of tokens."""
        data, at = text_bytes(texts)
        if self.lower:
            data = lowered(data, at)
        cuts = np.zeros(len(data) + 1, bool)
        cuts[at] = True
        cuts[1:-1] |= self.word_edges(byte_kinds(data))
        cuts = np.flatnonzero(cuts)
        if len(cuts) < 2:
            return np.zeros(0, np.int32), np.zeros(len(at) - 1, np.int64)
        pieces = as_strings(data, cuts).dictionary_encode()
        ids, starts, counts = self.encode_pieces(pieces.dictionary)
        piece = pieces.indices.to_numpy()
        counts = counts[piece]
        return gather(ids, starts[piece], counts), np.diff(starts_of(counts)[np.searchsorted(cuts, at)])

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where each piece's ids start and how many they are. Pieces met
        before are looked up; the memory of them starts afresh when it is full."""
        known = np.array(pc.index_in(pieces, value_set=self.known[0]).fill_null(-1), np.int64)
        new = np.flatnonzero(known < 0)
        ids, counts = self.encode_new(pieces.take(pa.array(new)))
        strings, all_ids, all_counts = self.known
        starts = np.concatenate([starts_of(all_counts)[:-1], len(all_ids) + starts_of(counts)[:-1]])
        known[new] = len(strings) + np.arange(len(new))
        all_ids, all_counts = np.concatenate([all_ids, ids]), np.concatenate([all_counts, counts])
        if len(all_counts) <= KNOWN_PIECES:
            self.known = pa.concat_arrays([strings, pieces.take(pa.array(new))]), all_ids, all_counts
        else:
            self.known = NOTHING_KNOWN
        return all_ids, starts[known], all_counts[known]

    def encode_new(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of one kind of character are words; the vocabulary's pattern cuts the others."""
        raw, at = text_bytes(pieces)
        lengths = np.diff(at)
        kinds = byte_kinds(raw)
        blank = np.zeros(len(lengths), np.int64) if self.lower else (kinds[at[:-1]] == BLANK).astype(np.int64)
        odd = starts_of(~np.isin(kinds, (LETTER, DIGIT, MARK)))
        whole = (odd[at[1:]] == odd[at[:-1] + blank]) & (lengths > blank)
        if self.lower:
            whole &= (kinds[at[:-1]] != DIGIT) | (lengths == 1)
        mixed = np.flatnonzero(~whole)
        words, per_piece = [], []
        for piece in pieces.take(pa.array(mixed)).to_pylist():
            found = self.split(piece)
            words += found
            per_piece.append(len(found))
        more, more_at = text_bytes(pa.array(words, pa.large_string()))
        single = np.flatnonzero(whole)
        ids, counts = self.encode_words(
            np.concatenate([raw, more]),
            np.concatenate([at[single], len(raw) + more_at[:-1]]),
            np.concatenate([lengths[single], np.diff(more_at)]),
        )
        if any(w in self.special for w in words):
            runs = np.split(ids, np.cumsum(counts)[:-1])
            for i, word in enumerate(words, len(single)):
                if word in self.special:
                    runs[i], counts[i] = np.array([self.special[word]], np.int32), 1
            ids = np.concatenate(runs)
        word_starts = starts_of(counts)
        starts, total = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        starts[single], total[single] = word_starts[: len(single)], counts[: len(single)]
        edges = word_starts[len(single) + starts_of(np.array(per_piece, np.int64))]
        starts[mixed], total[mixed] = edges[:-1], np.diff(edges)
        return gather(ids, starts, total), total

    def word_edges(self, kinds: np.ndarray) -> np.ndarray:
        """Where a word surely ends: between a byte and the next one."""
        a, b = kinds[:-1], kinds[1:]
        plain_a, plain_b = (a >= LETTER) & (a <= MARK), (b >= LETTER) & (b <= MARK)
        edges = (a != b) & plain_a & plain_b
        if self.lower:
            return edges | (a >= BLANK) | (b >= BLANK)
        edges |= (b == BLANK) & (a != BLANK) | (b == BREAK) & plain_a
        edges[1:] |= (a[1:] == BREAK) & plain_b[1:] & plain_a[:-1]
        return edges

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return gather(self.piece_bytes, self.piece_starts[ids], np.diff(self.piece_starts)[ids])

    def split(self, piece: str) -> list[str]:
        """Words of a piece of text, as the vocabulary's own rules cut it. A special token is a word."""
        if "<|" in piece and any(token in piece for token in self.special):
            parts = [p for p in self.between.split(piece) if p]
            return [w for p in parts for w in ([p] if p in self.special else self.split(p))]
        if piece.isascii():
            return self.find(piece.lower() if self.lower else piece)
        if self.lower:
            piece = self.tokenizer.normalizer.normalize_str(piece)
        if max(piece, default="") <= LATIN:
            return self.find(piece)
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)
        return [bytes(self.byte_of[c] for c in word).decode() for word, _ in cut]


@functools.cache
def encoder_of(definition: str) -> PairEncoder:
    """One encoder for all tasks that a worker process runs."""
    return PairEncoder(definition)


def encoder_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokens(documents: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Encode every whole ``text`` and decode the ids again.

    ``vocabulary`` is the path of a byte-level ``tokenizers`` file without
    normaliser. Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, if
    ``with_ids``, ``ids`` (little-endian unsigned 32-bit numbers) and ``decoded``
    (the text that they stand for). The digests are lowercase hex. A null text is
    read as empty and has no tokens; repeated rows each give a row; other columns
    are left out.
    """
    definition = documents.sparkSession.sparkContext.broadcast(encoder_definition(vocabulary))
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        for batch in slices(batches, SLICE):
            ids, counts = encoder.encode_texts(batch.column("text"))
            at = starts_of(counts)
            decoded = encoder.decode(ids)
            sizes = starts_of(np.diff(encoder.piece_starts)[ids])[at]
            id_bytes = [ids[a:b].astype("<u4").tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            texts = [decoded[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(sizes[:-1], sizes[1:], strict=True)]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(b).hexdigest() for b in id_bytes], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
            }
            if with_ids:
                columns |= {"ids": pa.array(id_bytes, pa.binary()), "decoded": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select(documents["doc_id"].cast("long"), whole_text())
    return rows.mapInArrow(encode, schema + (", ids binary, decoded string" if with_ids else ""))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return tokens(read_documents(spark, tables_dir), vocabulary_path("byte_bpe_50k.json"), with_ids=False)
