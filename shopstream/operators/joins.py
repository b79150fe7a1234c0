"""A lookup join that stays balanced when one key is hot.

Joining a large, skewed table to a keyed lookup table by a plain shuffle join
puts every row of a hot key into one task. If the lookup table is small, a
size check proves it and it is broadcast: no shuffle of the large side at all.
Otherwise both sides are salted: each large row gets a salt from a hash of its
own unique id (stable across task retries), and each lookup row is copied once
per salt value, so a hot key is spread over ``salts`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_SALTS = 32


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    large: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id: list[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join ``large`` to ``lookup`` (unique on ``key``) with ``how`` in
    ("left", "inner"). ``row_id`` names columns unique per large row, used for
    the salt."""
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    if fits_broadcast(lookup, max_broadcast_rows):
        return large.join(F.broadcast(lookup), on=key, how=how)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in row_id]), F.lit(salts)).cast("int")
    salted_large = large.withColumn("_salt", salt)
    salted_lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_large.join(salted_lookup, on=[key, "_salt"], how=how).drop("_salt")
