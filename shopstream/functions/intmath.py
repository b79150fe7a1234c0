"""32-bit integer arithmetic with the record format's overflow rules.

Points are Java ``int`` values: a narrowing cast from a double truncates toward
zero and saturates (NaN becomes 0), while addition wraps around in two's
complement. Spark's own casts throw or give null on overflow under ANSI mode, so
both rules are spelled out here as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647
TWO_POW_32 = 4294967296


def saturating_int(total: Column) -> Column:
    """Truncate a double toward zero into int range; NaN and null give 0.

    ``least``/``greatest`` skip nulls, so a null total is mapped to 0 first;
    otherwise it would saturate to the maximum.
    """
    clamped = F.greatest(F.least(total, F.lit(float(INT_MAX))), F.lit(float(INT_MIN)))
    return (
        F.when(total.isNull() | F.isnan(total), F.lit(0))
        .otherwise(clamped.cast("int"))
        .cast("int")
    )


def unsigned32(value: Column) -> Column:
    """The residue of a (big)int modulo 2^32, in [0, 2^32), as bigint.

    Sums of residues can be reduced again at any point, which makes the wrapped
    sum associative: partial sums from different tasks combine exactly.
    """
    return F.pmod(value.cast("bigint"), F.lit(TWO_POW_32))


def wrap_int32(value: Column) -> Column:
    """Map a bigint to int with 32-bit two's-complement wrap-around."""
    return (F.pmod(value.cast("bigint") + F.lit(2147483648), F.lit(TWO_POW_32)) - F.lit(2147483648)).cast(
        "int"
    )
