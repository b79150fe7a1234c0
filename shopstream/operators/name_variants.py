"""Loyalty ids that are nearly the name of a stored balance.

Loyalty identity is a name as exact text, so a misspelt name earns points on a balance of
its own. Two names at most one edit apart share one of their deletion keys: the name
itself, or the name without one of its characters. Names are joined on hashes of these
keys, so only likely pairs meet, and then compared exactly. A key is shared by few
different names, so none is hot. A name of n characters has n + 1 keys.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: The characters with the Unicode property White_Space.
WHITE_SPACE = re.compile(r"[\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """Names in lower case, without white space, with accents composed (NFC)."""
    return names.map(lambda name: unicodedata.normalize("NFC", WHITE_SPACE.sub("", name.lower())), na_action="ignore")


def deletion_keys(name: Column) -> Column:
    """Hashes of a text and of all texts that lack one of its characters."""
    without = F.transform(
        F.sequence(F.lit(0), F.length(name)),
        lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i), F.substring(name, i + 2, F.length(name)))),
    )
    return F.array_distinct(without)


def unknown_names(rewards: DataFrame, balances: DataFrame) -> DataFrame:
    """Loyalty ids without a stored balance, with their purchases and points."""
    earned = rewards.groupBy("customerId").agg(
        F.count("*").alias("purchases"), F.sum(F.col("currentRewardPoints").cast("long")).alias("points")
    )
    unknown = earned.join(balances, on="customerId", how="left_anti")
    return unknown.select(F.col("customerId").alias("loyaltyId"), "purchases", "points", folded("customerId").alias("name"))


def name_variants(unknown: DataFrame, balances: DataFrame) -> DataFrame:
    """Pairs of an unknown loyalty id and a stored one whose folded names are at most one
    character apart. ``unknown`` (``unknown_names``) is read twice; give a written table."""
    stored = balances.select(F.col("customerId").alias("balanceId"), "previousTotalPoints", folded("customerId").alias("balanceName"))
    keyed, stored_keyed = (
        rows.select(name).distinct().select(name, F.explode(deletion_keys(F.col(name))).alias("key"))
        for rows, name in ((unknown, "name"), (stored, "balanceName"))
    )
    pairs = keyed.join(stored_keyed, on="key").select("name", "balanceName").distinct()
    near = pairs.withColumn("edits", F.levenshtein("name", "balanceName", 1)).where("edits >= 0")
    found = near.join(unknown, on="name").join(stored, on="balanceName")
    return found.select("loyaltyId", "balanceId", "edits", "purchases", "points", "previousTotalPoints")
