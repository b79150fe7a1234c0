"""Card masking and the null-card rule of the purchase record.

A purchase without a card cannot be masked: the record format treats it as
fatal. Each purchase output must exclude such purchases on its own, so the rule
is a *filter* ahead of every branch; a check inside the masking projection
would be pruned by Catalyst from branches that never select the card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.config import NULL_CARD_ERROR
from shopstream.operators.decode import FAULT

CARD = "creditCardNumber"
NULL_CARD_REASON = "null card"


def mask_card(card: Column) -> Column:
    """Keep only the fourth dash-separated group: split on ``-`` with empty
    parts at the end dropped; under four parts gives ``xxxx``, otherwise
    ``xxxx-xxxx-xxxx-`` and the fourth part (which may be empty or long)."""
    parts = F.split(F.regexp_replace(card, r"-+\z", ""), "-")
    return F.when(card.isNull(), F.lit(None).cast("string")).when(
        F.size(parts) < 4, F.lit("xxxx")
    ).otherwise(F.concat(F.lit("xxxx-xxxx-xxxx-"), F.element_at(parts, 4)))


def require_card(purchases: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Purchases with a card. ``on_error="fail"`` stops the job at the first
    null card with the record format's error; ``"quarantine"`` drops them (see
    ``null_card_rejects`` for the rows set aside)."""
    card = F.col(CARD)
    if on_error == "fail":
        return purchases.filter(F.assert_true(card.isNotNull(), F.lit(NULL_CARD_ERROR)).isNull())
    if on_error == "quarantine":
        return purchases.filter(card.isNotNull())
    raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")


def null_card_rejects(purchases: DataFrame, keep: list[str]) -> DataFrame:
    """Purchases without a card, with the record format's error; no payload."""
    return purchases.filter(F.col(CARD).isNull()).select(*keep, F.lit(NULL_CARD_ERROR).alias("error"))


def mask_cards(purchases: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Masked purchases: null cards removed (or fatal), every other field kept."""
    return require_card(purchases, on_error).withColumn(CARD, mask_card(F.col(CARD)))


def purchase_quarantine(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """Purchase records set aside by key and reason only, never the payload:
    records that do not decode, and decoded purchases without a card."""
    reason = F.when(F.col(FAULT).isNotNull(), F.col(FAULT)).when(
        F.col(CARD).isNull(), F.lit(NULL_CARD_REASON)
    )
    return decoded.select(*keep, reason.alias("reason")).filter(F.col("reason").isNotNull())
