"""Finding and redacting credentials in texts.

Running every pattern over every text is slow, and most texts hold no secret. So
each pattern yields a Boolean query over trigrams that any match must contain. A
trigram index of each slice of texts answers the queries, and only the candidates
are searched with the pattern itself. Patterns without a mandatory trigram are
run over all texts.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as ops
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopstream.llm.texts import map_rows, read_documents, schema_with, slices, text_bytes, whole_text

#: A part of a pattern with more strings than this counts as unknown text.
MOST_STRINGS = 64
REDACTED = "[secret removed]"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
KEY_NAME = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
#: What follows the first line of a key: all up to its last line or, without one, its header
#: fields, its long lines of base64 and a shorter one.
KEY_BODY = (
    rf"(?:[^-]*(?:-(?!----)[^-]*)*-----END {KEY_NAME}"
    r"|(?:\s+(?:Proc-Type|DEK-Info|Version|Comment):[^\n]*)*(?:[^A-Za-z0-9]{1,20}[A-Za-z0-9+/=]{40,})*"
    r"(?:[^\S\n]*\n[^\S\n]*[A-Za-z0-9+/=]+(?=[^\S\n]*(?:\n|$)))?)"
)
#: Whole lines of base64 that end in the last line of a key whose first line is missing.
KEY_REST = r"(?<![A-Za-z0-9+/=])(?<![A-Za-z0-9+/=-]\n)(?<![A-Za-z0-9+/=-]\r\n)[A-Za-z0-9+/=]+(?:\r?\n[A-Za-z0-9+/=]+)*\r?\n"
#: Well-known formats of issued credentials.
FORMAT_RULES = (
    Rule("private_key", rf"(?:(-----BEGIN )|{KEY_REST}-----END ){KEY_NAME}(?(1){KEY_BODY})"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("url_login", r"[a-z]{2,10}://[^\s/:@]*:[^\s/@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES

#: All of the clauses must hold; a clause holds if all trigrams of one of its alternatives occur.
Query = list[list[frozenset[str]]]


def strings_of(item: tuple) -> set[str] | None:
    """All strings that a part of a pattern matches, in lower case, if they are few."""
    kind, value = item
    if kind is ops.LITERAL:
        return {chr(value).lower()}
    if kind is ops.IN and all(k in (ops.LITERAL, ops.RANGE) for k, _ in value):
        codes = {c for k, v in value for c in ([v] if k is ops.LITERAL else range(v[0], v[1] + 1))}
        return {chr(c).lower() for c in codes} if len(codes) <= MOST_STRINGS else None
    if kind is ops.SUBPATTERN:
        return sequence_strings(value[-1])
    if kind is ops.BRANCH:
        each = [sequence_strings(branch) for branch in value[1]]
        return set().union(*each) if None not in each else None
    if kind is ops.MAX_REPEAT and value[:2] == (0, 1):
        once = sequence_strings(value[2])
        return None if once is None else once | {""}
    return None


def sequence_strings(items) -> set[str] | None:
    found = {""}
    for item in items:
        own = strings_of(item)
        if own is None or len(found) * len(own) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in own}
    return found


def trigram_query(pattern: str) -> Query:
    """What any match of the pattern contains, letters taken in lower case."""
    query: Query = []

    def close(run: set[str]) -> set[str]:
        if all(len(s) >= 3 for s in run):
            query.append(sorted({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}, key=sorted))
        return {""}

    run = {""}
    for item in _parser.parse(pattern):
        own = strings_of(item)
        if own is None:
            run = close(run)
        elif len(run) * len(own) > MOST_STRINGS:
            close(run)
            run = own
        else:
            run = {a + b for a in run for b in own}
    close(run)
    return query


class TrigramIndex:
    """For a slice of texts: which of them hold each trigram that the queries name."""

    def __init__(self, queries: list[Query]):
        self.names = sorted({t for q in queries for clause in q for grams in clause for t in grams if t.isascii()})
        self.number = {t: i for i, t in enumerate(self.names)}
        self.table = np.full(1 << 21, len(self.names), np.uint8 if len(self.names) < 255 else np.uint16)
        for name, i in self.number.items():
            a, b, c = name.encode()
            self.table[a << 14 | b << 7 | c] = i

    def postings(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One row of flags for each trigram, one flag for each text."""
        found = np.zeros((len(self.names), len(at) - 1), bool)
        if len(data) < 3:
            return found
        lower = (data | ((data >= 65) & (data <= 90)).astype(np.uint8) << 5).astype(np.int32)
        codes = lower[:-2] << 14 | lower[1:-1] << 7 | lower[2:]
        wide = (data[:-2] | data[1:-1] | data[2:]) >= 0x80
        codes[wide] = 0
        grams = self.table.take(codes)
        places = np.flatnonzero(grams < len(self.names))
        text = np.searchsorted(at, places, side="right") - 1
        inside = places + 2 < at[text + 1]
        found[grams[places[inside]], text[inside]] = True
        return found

    def candidates(self, query: Query, postings: np.ndarray) -> np.ndarray:
        """The texts that the query admits."""
        admitted = np.ones(postings.shape[1], bool)
        for clause in query:
            any_of = np.zeros_like(admitted)
            for grams in clause:
                any_of |= postings[[self.number[t] for t in grams]].all(axis=0) if all(t in self.number for t in grams) else True
            admitted &= any_of
        return np.flatnonzero(admitted)


@functools.cache
def prepared(rules: tuple[Rule, ...]):
    queries = [trigram_query(rule.pattern) for rule in rules]
    return queries, TrigramIndex(queries), [re.compile(rule.pattern) for rule in rules]


def find_secrets(texts: pa.Array, rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """Each text's matches as ``(start, rule, end)`` in code points, by start and then rule."""
    queries, index, patterns = prepared(rules)
    postings = index.postings(*text_bytes(texts))
    words, found = texts.to_pylist(), [[] for _ in range(len(texts))]
    for i, (rule, query, pattern) in enumerate(zip(rules, queries, patterns, strict=True)):
        for text in index.candidates(query, postings).tolist():
            for match in pattern.finditer(words[text]):
                if match.end(rule.group) - match.start(rule.group) >= rule.least:
                    found[text].append((match.start(), i, match.end()))
    return [sorted(matches) for matches in found]


def scan_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets of every whole ``text``, one row per document.

    Returns ``doc_id, spans`` (an array of ``kind, start, end`` by start and then
    the rules' order; code points, the end exclusive). Matches of one rule do not
    overlap; those of different rules may. A null text is read as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches):
            spans = [[(rules[i].kind, a, b) for a, i, b in found] for found in find_secrets(batch.column("text"), rules)]
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in found] for found in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], names=["doc_id", "spans"])

    rows = documents.select(documents["doc_id"].cast("long"), whole_text())
    return rows.mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def redact_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same documents with each stretch of secrets replaced by ``REDACTED``.
    Other columns, and null texts, stay as they are."""

    def redact(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
        parts, kept = [], 0
        for start, _, end in spans:
            if start >= kept:
                parts += [text[kept:start], REDACTED]
            kept = max(kept, end)
        return "".join([*parts, text[kept:]]) if spans else text

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            found = find_secrets(texts.fill_null(""), rules)
            cleaned = pa.array([redact(t, s) for t, s in zip(texts.to_pylist(), found, strict=True)], texts.type)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", cleaned)

    return map_rows(documents, clean, schema_with(documents, ""))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts and a digest of the base rules' spans, and all spans as text."""
    counts = [f"CAST(size(filter(spans, s -> s.kind = '{r.kind}')) AS LONG) AS n_{r.kind}" for r in BASE_RULES]
    base = ", ".join(f"'{r.kind}'" for r in BASE_RULES)
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return scan_secrets(read_documents(spark, tables_dir)).selectExpr(
        "doc_id",
        *counts,
        f"sha2({joined.format(f'filter(spans, s -> s.kind IN ({base}))')}, 256) AS base_sha256",
        f"{joined.format('spans')} AS spans",
    )
