"""Text renderings that must match the JVM record format exactly.

All of these are built-in Spark expressions, so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(value: Column) -> Column:
    """``%.2f`` as the JVM prints it: the shortest round-trip digits, rounded
    half-up to two places (100.125 -> 100.13, 100.005 -> 100.01), a dot as the
    decimal mark, no grouping, NaN and Infinity spelled out.

    ``format_string`` formats with ``java.util.Formatter``, which is exactly
    that rule; ``format_number`` would add grouping and ``round`` is binary.
    """
    return F.format_string("%.2f", value.cast("double"))


def java_double_text(value: Column) -> Column:
    """``Double.toString``: plain decimal with at least one fraction digit for
    1e-3 <= |x| < 1e7, else ``d.dddE<exp>``; NaN, Infinity, -Infinity; null as
    ``null``."""
    return F.coalesce(value.cast("double").cast("string"), F.lit("null"))


def java_local_datetime_text(ts: Column) -> Column:
    """``LocalDateTime.toString``: ``YYYY-MM-DDThh:mm``, then ``:ss`` when the
    seconds or the fraction are non-zero, then the fraction as 3 or 6 digits,
    the fewest that show it. Null prints ``null``.

    Built from the zone-free text of the local date-time (never through a
    session time zone, which would shift times in a daylight-saving gap)."""
    text = ts.cast("timestamp_ntz").cast("string")  # YYYY-MM-DD hh:mm:ss[.f]
    frac = F.rpad(F.substring(text, 21, 6), 6, "0")
    secs = F.substring(text, 18, 2)
    fraction = (
        F.when(frac == F.lit("000000"), F.lit(""))
        .when(F.substring(frac, 4, 3) == F.lit("000"), F.concat(F.lit("."), F.substring(frac, 1, 3)))
        .otherwise(F.concat(F.lit("."), frac))
    )
    tail = F.when((secs == F.lit("00")) & (frac == F.lit("000000")), F.lit("")).otherwise(
        F.concat(F.lit(":"), secs, fraction)
    )
    head = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 5))
    return F.coalesce(F.concat(head, tail), F.lit("null"))


def iso_local_datetime(ts: Column) -> Column:
    """Wire form of a local date-time: ``YYYY-MM-DDThh:mm:ss`` plus ``.`` and the
    fraction without trailing zeros when it is not zero; null stays null."""
    return F.regexp_replace(ts.cast("timestamp_ntz").cast("string"), " ", "T")


def text_or_null(value: Column) -> Column:
    """A value as ``%s`` prints it: ``null`` for null."""
    return F.coalesce(value.cast("string"), F.lit("null"))
