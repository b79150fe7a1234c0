"""What went before, row by row: running totals and latest dates, safe under skew.

A plain ``sum().over(Window.partitionBy(customer).orderBy(...))`` sends every
purchase of a customer to one task; one loyalty id may hold a large share of
all purchases, so that task would hold it all. Sums of residues mod 2^32 and
maxima can be taken in any grouping, so they are computed in two levels instead:

1. Rows are cut into chunks that are intervals of the ordering: a chunk is
   (customer, ``log_time`` bucket of ``chunk_seconds``). The order is
   (log_time, log_partition, log_offset), whose first key is the time, so
   chunks never interleave.
2. Every chunk is summed up to one small row, with partial sums before the
   shuffle; a window over a customer's chunks gives what all earlier ones hold.
3. A window inside each chunk gives what its earlier rows hold (partitioned by
   customer *and* chunk, so a busy customer is spread over many tasks), and the
   two are put together.

The input is read by both levels; give a written table when it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopstream.functions.intmath import TWO_POW_32, unsigned32, wrap_int32
from shopstream.operators.joins import lookup_join
from shopstream.operators.rewards import add_points

ORDER = ["log_time", "log_partition", "log_offset"]
DEFAULT_CHUNK_SECONDS = 60


class Summary(NamedTuple):
    """A value of many rows that can be taken of parts of them first."""

    of_rows: Callable[[Column, WindowSpec | None], Column]
    of_two: Callable[[Column, Column], Column]


def _sum32(values: Column, over: WindowSpec | None = None) -> Column:
    total = F.sum(values)
    return F.pmod(total if over is None else total.over(over), F.lit(TWO_POW_32))


def _latest(values: Column, over: WindowSpec | None = None) -> Column:
    return F.max(values) if over is None else F.max(values).over(over)


#: The sum of residues modulo 2^32, null if there are no rows.
SUM32 = Summary(_sum32, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
#: The latest value, nulls ignored.
LATEST = Summary(_latest, F.greatest)


def with_earlier(
    rows: DataFrame, key: str, values: dict[str, tuple[Column, Summary]], chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Add a column per entry of ``values``: its summary over all earlier rows with the
    same ``key`` (never null), in the order of log_time, log_partition and log_offset."""
    chunk = F.floor(F.unix_micros(F.col("log_time")) / F.lit(chunk_seconds * 1_000_000)).cast("bigint")
    rows = rows.select("*", chunk.alias("_chunk"), *[value.alias(f"_value_{name}") for name, (value, _) in values.items()])

    chunks = rows.groupBy(key, "_chunk").agg(
        *[summary.of_rows(F.col(f"_value_{name}"), None).alias(f"_value_{name}") for name, (_, summary) in values.items()]
    )
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        key, "_chunk", *[s.of_rows(F.col(f"_value_{name}"), before).alias(f"_before_{name}") for name, (_, s) in values.items()]
    )

    inside = Window.partitionBy(key, "_chunk").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"_inside_{name}": s.of_rows(F.col(f"_value_{name}"), inside) for name, (_, s) in values.items()})
    together = {name: s.of_two(F.col(f"_before_{name}"), F.col(f"_inside_{name}")) for name, (_, s) in values.items()}
    unneeded = [f"{part}{name}" for part in ("_value_", "_before_", "_inside_") for name in values]
    # The rows lie sorted by key and chunk; a merge join leaves them in the tasks where they are.
    return rows.join(chunks.hint("merge"), on=[key, "_chunk"], how="inner").withColumns(together).drop("_chunk", *unneeded)


def running_totals(
    rewards: DataFrame,
    customer: str = "customerId",
    points: str = "currentRewardPoints",
    out: str = "totalRewardPoints",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Replace ``out`` with the customer's running wrapped sum of ``points``,
    ordered by (log_time, log_partition, log_offset)."""
    own = unsigned32(F.col(points))
    summed = with_earlier(rewards, customer, {"_earlier": (own, SUM32)}, chunk_seconds)
    total = wrap_int32(F.col("_earlier") + own).alias(out)
    return summed.select(*[total if c == out else F.col(c) for c in rewards.columns])


def accumulated_rewards(rewards: DataFrame, balances: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Complete reward records: ``totalRewardPoints`` is the customer's stored balance with
    all points up to this purchase (32-bit wrap-around), and ``daysFromLastPurchase`` the
    whole days since the latest ``purchaseDate`` before it, 0 if there is none or it is later."""
    own = unsigned32(F.col("currentRewardPoints"))
    values = {"_earlier": (own, SUM32), "_last": (F.col("purchaseDate"), LATEST)}
    summed = with_earlier(rewards, "customerId", values, chunk_seconds)
    known = balances.select("customerId", "previousTotalPoints")
    joined = lookup_join(summed, known, "customerId", ["log_partition", "log_offset"])
    days = F.expr("CASE WHEN purchaseDate > _last THEN CAST(extract(DAY FROM purchaseDate - _last) AS INT) ELSE 0 END")
    complete = {
        "totalRewardPoints": add_points(F.col("_earlier") + own, F.col("previousTotalPoints")),
        "daysFromLastPurchase": days,
    }
    return joined.select(*[complete[c].alias(c) if c in complete else F.col(c) for c in rewards.columns])
