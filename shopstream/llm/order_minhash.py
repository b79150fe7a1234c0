"""Document fingerprints that notice the order of the text.

The text's runs of ``RUN_WORDS`` words are numbered by occurrence, so that a
repeated run counts each time, and hashed. The hashes fall into ``SLOTS`` ranges.
Each range keeps its two least ones, puts them back in the order in which they
stand in the text, and hashes them together; a range with one run borrows the
least run of the next filled range. Two texts agree in a slot if they share these
runs in the same order, so their likeness falls with every insertion, deletion
and move between them.

All steps are Spark column functions over arrays; the sorted arrays hold long
numbers, each a hash with a position in its low bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 3
SLOT_BITS = 7
#: Of the 64 bits of an entry, the low ones hold the position in the text.
POSITION_BITS = 26
#: Texts whose words are longer than this on average are written without blanks. Their words are all strings of ``CHARACTERS``, which overlap.
WORD_LENGTH = 24
CHARACTERS = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def hash_part(entry: Column) -> Column:
    return F.shiftright(entry, POSITION_BITS)


def slot(entry: Column) -> Column:
    return F.shiftright(entry, 64 - SLOT_BITS)


def position(entry: Column) -> Column:
    return entry.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def entry_of(hashed: Column, at: Column) -> Column:
    """A hash whose low bits are replaced by a position."""
    return hashed.bitwiseAND(F.lit(-1 << POSITION_BITS)).bitwiseOR(at.cast("long"))


def repeats(entries: Column) -> Column:
    """Of sorted entries, those with the hash of the one before."""
    return F.filter(entries, lambda x, i: F.shiftright(x.bitwiseXOR(F.get(entries, i - 1)), POSITION_BITS) == 0)


def firsts(entries: Column) -> Column:
    """Of sorted entries, those with another hash than the one before."""
    return F.filter(entries, lambda x, i: ~F.shiftright(x.bitwiseXOR(F.get(entries, i - 1)), POSITION_BITS).eqNullSafe(0))


def places(entries: Column) -> Column:
    """The indexes of an array, none for an empty one."""
    return F.when(F.size(entries) > 0, F.sequence(F.lit(0), F.size(entries) - 1)).otherwise(F.expr("array()").cast("array<int>"))


def numbered(entries: Column) -> Column:
    """Sorted entries of runs, with the second and later occurrences hashed anew with their number."""

    def renumber(again: Column) -> Column:
        def one_run(start: Column, end: Column) -> Column:
            return F.transform(
                F.sequence(start, end - 1),
                lambda i: entry_of(F.xxhash64(hash_part(F.get(again, i)), i - start), position(F.get(again, i))),
            )

        differs = lambda i: ~hash_part(F.get(again, i)).eqNullSafe(hash_part(F.get(again, i - 1)))
        starts = F.filter(places(again), differs)
        return let(
            starts,
            lambda s: F.flatten(F.transform(s, lambda start, j: one_run(start, F.coalesce(F.get(s, j + 1), F.size(again))))),
        )

    return let(
        repeats(entries),
        lambda again: F.when(F.size(again) == 0, entries).otherwise(F.sort_array(F.concat(firsts(entries), renumber(again)))),
    )


def least_of_slots(entries: Column) -> Column:
    """The two least entries of every slot, from sorted entries."""
    return F.filter(entries, lambda x, i: ~slot(x.bitwiseXOR(F.get(entries, i - 2))).eqNullSafe(0))


def slot_hashes(least: Column) -> Column:
    """One number per filled slot: the slot in its high bits, below it the hash of two entries in text order.

    They are its least one and the next, which is another slot's if it has no other; the first follows the last."""

    def combined(x: Column, i: Column) -> Column:
        other = F.coalesce(F.get(least, i + 1), F.get(least, F.lit(0)))
        ahead = position(x) < position(other)
        pair = F.when(ahead, F.xxhash64(hash_part(x), hash_part(other))).otherwise(F.xxhash64(hash_part(other), hash_part(x)))
        below = F.shiftrightunsigned(pair, SLOT_BITS)
        return F.when((i == 0) | (slot(F.get(least, i - 1)) != slot(x)), F.shiftleft(slot(x), 64 - SLOT_BITS).bitwiseOR(below))

    return F.filter(F.transform(least, combined), lambda x: x.isNotNull())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text, as an array of at most ``2 ** SLOT_BITS`` numbers.

    Equal texts have equal fingerprints. A text of fewer than ``RUN_WORDS`` words
    counts as one run; a null, empty or blank one has an empty fingerprint.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.when(F.trim(text) == "", F.expr("array()").cast("array<string>")).otherwise(F.split(text, " "))
    unbroken = F.regexp_extract_all(text, F.lit(rf"(?=(\S{{1,{CHARACTERS}}}))"), 1)
    words = let(words, lambda w: F.when(F.length(text) > F.size(w) * (WORD_LENGTH + 1), unbroken).otherwise(w))

    def entries(w: Column) -> Column:
        last = F.greatest(F.size(w) - RUN_WORDS, F.lit(0))
        run = lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(RUN_WORDS)])
        hashed = F.transform(F.sequence(F.lit(0), last), lambda i: entry_of(run(i), i))
        return F.when(F.size(w) > 0, F.sort_array(hashed)).otherwise(F.expr("array()").cast("array<bigint>"))

    return let(words, lambda w: let(entries(w), lambda e: let(numbered(e), lambda n: let(least_of_slots(n), slot_hashes))))


def as_text(prints: Column) -> Column:
    """A fingerprint as a string: 16 hex digits for each number."""
    return F.array_join(F.transform(prints, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """The share of filled slots in which two fingerprints agree, from 0 to 1; two empty ones are alike."""
    slots = F.size(F.array_union(F.transform(one, slot), F.transform(other, slot)))
    return F.when(slots == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / slots)
