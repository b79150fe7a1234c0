"""Repairing the structure of conversations with the fewest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Edits are to keep a turn (K), give it another role (R),
delete it (D) or insert an empty one (I). The cheapest edits are found by the Viterbi
algorithm: for each role that the last turn can have, only the best way there survives.

The ways form a tree of back-pointers. A turn that no survivor builds on any more is
dropped, and as soon as all survivors have an ancestor in common, the edits up to it
are final and leave memory. So a conversation of any length takes the memory of its
longest unresolved stretch, mostly a few turns. Among equally cheap edits the first in
the order of their letters wins, which may be decided by the whole unresolved stretch;
the survivors' order is carried from turn to turn, so their letters are not read again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.texts import SLICE_BYTES, schema_with, slices

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
#: What an unfinished turn costs if it stays.
UNFINISHED_COST = 3
NEW_ROLES = {"u": "user", "a": "assistant"}
#: By the initial of the last turn's role ("" at the start): the initial that may follow.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Inserts that complete a conversation which ends there.
CLOSING = {"": "", "s": "II", "u": "I", "a": ""}
#: From any survivor, inserting and deleting a turn gives all that another one could.
MOST_BEHIND = COSTS["I"] + COSTS["D"]

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
TURN_COLUMNS = ["turn", "role", "text", "fault"]


@lru_cache(maxsize=None)
def moves(initial: str, fault: str | None) -> list[tuple[str, str, int, str]]:
    """How a turn can be edited, maybe behind an inserted one: the last role's initial
    before and after, the cost, and the edits."""
    found = []
    for before in NEXT:
        found.append((before, before, COSTS["D"], "D"))
        if fault in (BLANK, DUPLICATE):
            continue
        more = UNFINISHED_COST if fault == TRUNCATED else 0
        for last, inserts in ((before, ""), (NEXT[before], "I")):
            cost = more + len(inserts) * COSTS["I"]
            if initial == NEXT[last] or (initial == "s" and last == ""):
                found.append((before, initial, cost, inserts + "K"))
            found.append((before, NEXT[last], cost + COSTS["R"], inserts + "R"))
    return found


class Step:
    """A turn as edited on the way of some survivors; ``onward`` counts and names the steps that build on it."""

    __slots__ = ("before", "turn", "edits", "onward")

    def __init__(self, before: Step | None, turn, edits: str):
        self.before, self.turn, self.edits, self.onward = before, turn, edits, []


def cheapest_edits(turns: Iterable[tuple]) -> Iterator[tuple[tuple | None, str]]:
    """Each of a conversation's ``turns`` (``TURN_COLUMNS``) with its edits, in order,
    as soon as they are final. Inserts at the end come without a turn."""
    common = Step(None, None, "")
    # By the last role's initial: cost, place among the survivors by letters, last step.
    survivors = {"": (0, 0, common)}
    for turn in turns:
        best: dict[str, tuple] = {}
        for before, after, cost, edits in moves(turn[1][:1] if turn[1][:1] in NEXT else "?", turn[3]):
            if before in survivors:
                so_far, place, _ = survivors[before]
                way = (so_far + cost, place, edits, before)
                if after not in best or way < best[after]:
                    best[after] = way
        least = min(way[0] for way in best.values())
        ways = sorted((way[1:3], after, way) for after, way in best.items() if way[0] <= least + MOST_BEHIND)
        earlier, survivors = survivors, {}
        for place, (_, after, (cost, _, edits, before)) in enumerate(ways):
            step = Step(earlier[before][2], turn, edits)
            step.before.onward.append(step)
            survivors[after] = (cost - least, place, step)
        for _, _, step in earlier.values():
            while not step.onward and step.before:
                step.before.onward.remove(step)
                step = step.before
        while len(common.onward) == 1:
            common = common.onward[0]
            common.before = None
            yield common.turn, common.edits
    _, _, closing, last = min((s[0] + len(CLOSING[k]) * COSTS["I"], s[1], CLOSING[k], k) for k, s in survivors.items())
    rest, step = [], survivors[last][2]
    while step is not common:
        rest.append((step.turn, step.edits))
        step = step.before
    yield from reversed(rest)
    if closing:
        yield None, closing


def repaired(turns: Iterable[tuple]) -> Iterator[tuple]:
    """``edit, turn, role, text, old_role, fault`` for every edit of one conversation."""
    last = ""
    for turn, edits in cheapest_edits(turns):
        for edit in edits:
            if edit in "IR":
                last = NEXT[last]
            if edit == "I":
                yield edit, None, NEW_ROLES[last], "", None, None
                continue
            number, role, text, fault = turn
            if edit == "K":
                last = role[:1]
            yield edit, number, NEW_ROLES[last] if edit == "R" else role, text, role, fault


def conversations_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's id and turns, one turn in memory at a time. The rows of a
    conversation follow one another; its turns must be used up before the next."""
    rows = ((row[0], row[1:]) for b in slices(batches) for row in zip(*(b.column(c).to_pylist() for c in ["conv_id", *TURN_COLUMNS]), strict=True))
    ahead = next(rows, None)

    def turns(conversation) -> Iterator[tuple]:
        nonlocal ahead
        while ahead and ahead[0] == conversation:
            turn, ahead = ahead[1], next(rows, None)
            yield turn

    while ahead:
        yield ahead[0], turns(ahead[0])


def as_batches(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(x) for x in row if isinstance(x, str))
        if size > SLICE_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)


def with_faults(conversations: DataFrame) -> DataFrame:
    """The turns in order, each with its first ``fault``: ``blank`` (only white space),
    ``duplicate`` (role and text seen before in the conversation) or ``truncated`` (no
    sentence end). Turns with equal numbers go by role, then by text.

    The texts are moved once; repeated turns are found where the conversation lies."""
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("seen") > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )
    found = turns.repartition("conv_id").withColumn("seen", seen).withColumn("fault", fault).drop("seen")
    return found.sortWithinPartitions("conv_id", "turn", "role", "text")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every edit that repairs the conversations (``conv_id, turn, role, text``), in order.

    Returns ``conv_id, place, edit, turn, role, text, old_role, fault``; without the rows
    whose ``edit`` is D, ``role`` and ``text`` are the repaired conversation. Blank and
    repeated turns always go. A null role or text is read as one space, null turn numbers
    come first, other columns are left out, and no rows give none.
    """
    types = {f.name: f.dataType for f in conversations.schema.fields}

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        text = pa.string()
        rows = ((c, i, *edit) for c, turns in conversations_of(batches) for i, edit in enumerate(repaired(turns)))
        kinds = [to_arrow_type(types["conv_id"]), pa.int64(), text, pa.int64(), text, text, text, text]
        yield from as_batches(rows, ["conv_id", "place", "edit", "turn", "role", "text", "old_role", "fault"], kinds)

    more = "place long, edit string, turn long, role string, text string, old_role string, fault string"
    return with_faults(conversations).mapInArrow(edits, schema_with(conversations.select("conv_id"), more))


def audit(turns: Iterator[tuple]) -> tuple:
    """One conversation's repair in numbers; see ``audit_conversations``."""
    faults, letters, illegal, cost = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, [], 0, 0
    numbers, first, last, role_before = 0, None, None, None
    text_hash, begun = hashlib.sha256(), False
    for edit, number, role, text, old_role, fault in repaired(turns):
        letters.append(edit)
        cost += COSTS[edit]
        if edit != "I":
            illegal += role_before is not None and role_before[:1] + old_role[:1] not in ("su", "ua", "au")
            role_before = old_role
            if fault:
                faults[fault] += 1
            if number is not None and number != last:
                numbers, first, last = numbers + 1, number if first is None else first, number
        if edit != "D":
            cost += UNFINISHED_COST if fault == TRUNCATED else 0
            text_hash.update(f"{chr(10) if begun else ''}{role}:{text}".encode())
            begun = True
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, *faults.values(), illegal, cost, "".join(letters), text_hash.hexdigest()


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation about its faults and repair, for the same input as
    ``repair_conversations``.

    ``gaps`` is how many turn numbers are missing; ``blank``, ``duplicate`` and ``truncated``
    count turns by first fault, ``illegal`` pairs of neighbours whose roles may not follow
    one another. ``cost`` is that of the edits, ``audit`` their letters in order, and
    ``repaired_sha256`` the hash of the repaired ``role:text`` lines.
    """
    types = {f.name: f.dataType for f in conversations.schema.fields}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        rows = ((c, *audit(turns)) for c, turns in conversations_of(batches))
        yield from as_batches(rows, ["conv_id", *names], [to_arrow_type(types["conv_id"]), *[pa.int64()] * 6, pa.string(), pa.string()])

    more = ", ".join(f"{n} {'long' if i < 6 else 'string'}" for i, n in enumerate(names))
    return with_faults(conversations).mapInArrow(audits, schema_with(conversations.select("conv_id"), more))
