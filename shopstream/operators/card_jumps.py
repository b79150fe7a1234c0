"""Cards used in two different stores within minutes.

One card may hold a large share of all purchases, so its purchases are not gathered in
one task. They are cut into stretches of time, and each stretch also gets the purchases
of the minutes before it, where the predecessor of its first purchase must lie to count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.decode import distinct_records
from shopstream.operators.masking import CARD, mask_card

DEFAULT_MINUTES = 10
#: The length of a stretch as a multiple of the time limit.
LIMITS_PER_STRETCH = 6
RECORD_ID = ["log_partition", "log_offset"]
SECONDS = "CAST(CAST({} - {} AS INTERVAL SECOND) AS BIGINT)"


def card_uses(purchases: DataFrame) -> DataFrame:
    """Where and when each card of 16 digits was used, one row per record.

    ``purchases`` may still hold copies and full card numbers. Neither leaves this step:
    a card goes on as a hash with a random salt, and as its masked text."""
    digits = F.regexp_replace(CARD, "[^0-9]", "")
    card = F.sha2(F.concat(F.lit(uuid.uuid4().hex), digits), 256)
    known = purchases.where((F.length(digits) == 16) & F.col("storeId").isNotNull() & F.col("purchaseDate").isNotNull())
    return distinct_records(
        known.select(*RECORD_ID, "record_key", card.alias("card"), mask_card(F.col(CARD)).alias("maskedCard"), "storeId", "purchaseDate")
    )


def card_store_jumps(uses: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Uses (``card_uses``) whose direct predecessor was in another store at most ``minutes``
    earlier, with that predecessor. Order: purchase date, partition, offset."""
    limit = minutes * 60 + 1
    length = LIMITS_PER_STRETCH * limit
    at = F.expr(SECONDS.format("purchaseDate", "TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    own, reached = F.floor(at / length), F.floor((at + limit) / length)
    spread = uses.withColumn("own", own).withColumn("stretch", F.explode(F.array_distinct(F.array(own, reached))))
    order = Window.partitionBy("card", "stretch").orderBy("purchaseDate", *RECORD_ID)
    before = F.lag(F.struct(*RECORD_ID, "storeId", "purchaseDate")).over(order)
    jumps = spread.withColumn("before", before).where("stretch = own AND before.storeId != storeId")
    return jumps.where(f"purchaseDate - before.purchaseDate <= INTERVAL '{minutes}' MINUTE").select(
        *RECORD_ID, "record_key", "maskedCard", "storeId", "purchaseDate",
        F.col("before.log_partition").alias("previous_partition"), F.col("before.log_offset").alias("previous_offset"),
        F.col("before.storeId").alias("previousStoreId"), F.expr(SECONDS.format("purchaseDate", "before.purchaseDate")).alias("secondsBetween"),
    )
