"""Purchases priced far outside their department's usual range.

The usual range comes from quantile sketches, one for each day and department. They are
small and can be merged, so a new day is added without reading the days before it again,
and a busy department is summed up by all tasks that hold its purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.joins import lookup_join

#: The sketches' size parameter. Their quantiles are then off by about 0.1% of the rows,
#: far less than the 1% that reports rely on.
SKETCH_SIZE = 4096
DEFAULT_WIDTH = 3.0
SUMMARY_DDL = "day bigint, department string, prices binary"


def with_finite_price(purchases: DataFrame) -> DataFrame:
    return purchases.where("NOT isnan(price) AND abs(price) < double('Infinity')")


def daily_prices(purchases: DataFrame) -> DataFrame:
    """A sketch of all finite prices for each department and day of ``log_time`` (UTC,
    as days since 1970). Purchases without a department form one of their own."""
    day = F.floor(F.unix_seconds("log_time") / 86400).alias("day")
    return with_finite_price(purchases).groupBy(day, "department").agg(F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("prices"))


def merged_prices(summaries: DataFrame) -> DataFrame:
    """One sketch per day and department from several."""
    return summaries.groupBy("day", "department").agg(F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"))


def usual_prices(summaries: DataFrame) -> DataFrame:
    """The quartiles of each department's prices over all days. Sketches are random in
    part: write the result before using it more than once."""
    prices = summaries.groupBy("department").agg(F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"))
    quartile = lambda p: F.kll_sketch_get_quantile_double("prices", F.lit(p))
    return prices.select("department", quartile(0.25).alias("lowerQuartile"), quartile(0.75).alias("upperQuartile"))


def price_outliers(purchases: DataFrame, usual: DataFrame, width: float = DEFAULT_WIDTH) -> DataFrame:
    """Purchases whose price lies more than ``width`` times the distance of the quartiles
    (``usual_prices``) below the lower or above the upper one."""
    key = F.coalesce(F.concat(F.lit("="), "department"), F.lit("")).alias("key")
    ranges = usual.select(key, "lowerQuartile", "upperQuartile")
    rows = with_finite_price(purchases).select("log_partition", "log_offset", "record_key", "department", "price", key)
    reach = F.lit(width) * (F.col("upperQuartile") - F.col("lowerQuartile"))
    outside = (F.col("price") < F.col("lowerQuartile") - reach) | (F.col("price") > F.col("upperQuartile") + reach)
    return lookup_join(rows, ranges, "key", ["log_partition", "log_offset"], how="inner").where(outside).drop("key")
