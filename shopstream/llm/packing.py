"""Packing tokenised documents into training sequences of fixed size.

Each task packs its own stream of pieces by bounded-space best fit. A fixed
number of sequences is open at a time, held in a bitset with one bit per amount
of free space. A piece goes to the open sequence that it fills best. When too
many are open, the fullest closes for good, so a task's memory does not grow
with its input.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shopstream.llm.bpe import SLICE, encoder_definition, encoder_of, vocabulary_path
from shopstream.llm.texts import map_rows, read_documents, schema_with, slices, starts_of, whole_text

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 64
#: Documents packed by one task; only the sequences open at its end stay part-empty.
DOCUMENTS_PER_TASK = 50_000
END_OF_DOCUMENT = 1
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """The open sequences of one task, by free space."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.begun = self.open = self.free_bits = 0
        self.by_free: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of this length, and the piece's offset there."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self.take(free)
        else:
            if self.open >= self.most_open:
                self.take((self.free_bits & -self.free_bits).bit_length() - 1)
            free, sequence = self.size, self.begun
            self.begun += 1
        if free > length:
            self.by_free[free - length].append(sequence)
            self.free_bits |= 1 << (free - length)
            self.open += 1
        return sequence, self.size - free

    def take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits ^= 1 << free
        self.open -= 1
        return sequence


def token_pieces(documents: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Tokenise whole texts, end each with ``END_OF_DOCUMENT`` and cut only those
    longer than ``size``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if ``with_ids``,
    ``ids`` (little-endian unsigned 32-bit numbers). A null text is read as empty
    and gives one piece that holds the end mark alone.
    """
    definition = documents.sparkSession.sparkContext.broadcast(encoder_definition(vocabulary))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        for batch in slices(batches, SLICE):
            ids, counts = encoder.encode_texts(batch.column("text"))
            at = starts_of(counts)
            ids = np.insert(ids, at[1:], END_OF_DOCUMENT).astype("<u4")
            at += np.arange(len(at))
            pieces = -(-np.diff(at) // size)
            row = np.repeat(np.arange(len(pieces)), pieces)
            number = np.arange(len(row)) - starts_of(pieces)[row]
            start = number * size
            length = np.minimum(size, np.diff(at)[row] - start)
            spans = [ids[a : a + n].tobytes() for a, n in zip((at[row] + start).tolist(), length.tolist(), strict=True)]
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "piece": pa.array(number, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(s) for s in spans], pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(spans, pa.binary())} if with_ids else {}))

    rows = documents.select(documents["doc_id"].cast("long"), whole_text())
    return rows.mapInArrow(cut, PIECES + (", ids binary" if with_ids else ""))


def pack(pieces: DataFrame, tasks: int, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Give every piece a place: adds ``sequence_id`` and ``offset``.

    ``pieces`` has ``doc_id, piece, length`` (1 to ``size``) and any other
    columns, which are kept unless they have these names. Sequences have no gaps; their ids are unique, not
    dense. Each of the ``tasks`` leaves at most ``most_open`` sequences part-empty
    at its end.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, own = OpenSequences(size, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [opened.place(n) for n in batch.column("length").to_pylist()]
            sequence, offset = np.array(placed, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(own + sequence), pa.array(offset)],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    pieces = pieces.drop("sequence_id", "offset")
    schema = schema_with(pieces, "sequence_id long, offset long")
    return map_rows(pieces.repartition(tasks, "doc_id").sortWithinPartitions("doc_id", "piece"), place, schema)


def packing_tasks(documents: DataFrame) -> int:
    return max(1, math.ceil(documents.count() / DOCUMENTS_PER_TASK))


def packed_sequences(documents: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Tokenise, cut and pack whole documents; see ``token_pieces`` and ``pack``."""
    return pack(token_pieces(documents, vocabulary, with_ids=with_ids), packing_tasks(documents))


def sequence_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return packed_sequences(read_documents(spark, tables_dir), vocabulary_path("word_bpe_49k.json"), with_ids=False)
