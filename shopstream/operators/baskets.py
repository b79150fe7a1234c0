"""Items that customers buy together on one day.

The pairs of a basket grow with the square of its items. So a large basket is cut into
blocks of items, and every two blocks meet in a group of their own: a customer who buys
very much is spread over many tasks. Items travel as short digests, since names can be long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.joins import lookup_join

ITEMS_PER_BLOCK = 500


def basket_items(purchases: DataFrame) -> DataFrame:
    """The different items that each customer bought on each calendar date."""
    bought = purchases.where("customerId IS NOT NULL AND itemPurchased IS NOT NULL AND purchaseDate IS NOT NULL AND quantity > 0")
    basket = F.concat_ws(":", F.col("purchaseDate").cast("date"), "customerId")
    return bought.select(
        F.unhex(F.md5(basket)).alias("basket"), F.unhex(F.md5("itemPurchased")).alias("item"), F.col("itemPurchased").alias("name")
    ).distinct()


def items_bought_together(items: DataFrame, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """Pairs of items found in at least one basket, and how much more often than by chance.

    ``items`` (``basket_items``) is read several times; give a written table."""
    sizes = items.groupBy("basket").agg(F.count("*").alias("n"))
    large = sizes.where(F.col("n") > items_per_block).select("basket", F.ceil(F.col("n") / items_per_block).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    rows = lookup_join(items.select("basket", "item"), large, "basket", ["item"]).select(
        "basket", "item", F.pmod(F.xxhash64("item"), blocks).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    )
    ones = rows.select("basket", F.col("own").alias("row"), F.col("other").alias("column"), F.col("item").alias("one"))
    twos = rows.select("basket", F.col("other").alias("row"), F.col("own").alias("column"), F.col("item").alias("two"))
    pairs = ones.join(twos, on=["basket", "row", "column"]).where("one < two").groupBy("one", "two").agg(F.count("*").alias("baskets"))

    known = items.groupBy("item").agg(F.struct(F.first("name").alias("name"), F.count("*").alias("baskets")).alias("known"))
    for side, other in (("one", "two"), ("two", "one")):
        pairs = lookup_join(pairs, known.select(F.col("item").alias(side), F.col("known").alias(f"known_{side}")), side, [other], how="inner")
    a, b = (F.sort_array(F.array("known_one", "known_two"))[i] for i in (0, 1))
    lift = F.col("baskets").cast("double") * sizes.count() / (a["baskets"] * b["baskets"])
    return pairs.select(
        a["name"].alias("itemA"), b["name"].alias("itemB"), "baskets",
        a["baskets"].alias("basketsA"), b["baskets"].alias("basketsB"), lift.alias("lift"),
    )
