"""Exact medians of groups of any size, without sorting or holding a whole group.

Values are counted per range, where numbers of equal size share their first three digits; running sums of
these counts tell in which ranges the middle lies. Only values of those ranges are then counted one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .joins import same_keys

DIGITS = 3


def value_range(cents: Column) -> Column:
    """The lower end of a whole number's range; larger numbers never have a lower range."""
    width = F.pow(F.lit(10.0), F.greatest(F.length(F.abs(cents).cast("string")) - DIGITS, F.lit(0))).cast("decimal(30,0)")
    return (F.floor(cents / width) * width).cast("decimal(38,0)")


def group_medians(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """Per group of ``keys`` (NULL is a group) the median of ``value``, the mean of the two middle values of an even number.

    ``value`` is money with two decimals. NULL values don't count, and a group without others has no row. ``df``
    is read twice, so write it first if it is costly.
    """
    cents = (F.col(value) * 100).cast("decimal(30,0)")
    each = df.where(F.col(value).isNotNull()).select(*keys, cents.alias("v"), value_range(cents).alias("lo_end"))
    # The one or two middle places of n values, counted from 1.
    first, second = F.expr("(n + 1) div 2"), F.expr("(n + 2) div 2")

    def middle(counts: DataFrame, within: list[str], order: str) -> DataFrame:
        upto = F.sum("times").over(Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
        placed = counts.withColumn("upto", F.col("before") + upto)
        return placed.where((F.col("upto") >= first) & (F.col("upto") - F.col("times") < second))

    ranges = each.groupBy(*keys, "lo_end").agg(F.count("*").alias("times")).withColumn("before", F.lit(0).cast("long"))
    ranges = ranges.withColumn("n", F.sum("times").over(Window.partitionBy(*keys)))
    # At most two ranges per group.
    hit = middle(ranges, keys, "lo_end").select(*keys, "lo_end", "n", (F.col("upto") - F.col("times")).alias("before"))
    inside = each.alias("e").join(hit.alias("h"), same_keys("e", "h", [*keys, "lo_end"])).select("e.*", "h.n", "h.before")
    values = inside.groupBy(*keys, "lo_end", "n", "before", "v").agg(F.count("*").alias("times"))
    return middle(values, [*keys, "lo_end"], "v").groupBy(*keys).agg(
        ((F.min("v").cast("double") + F.max("v").cast("double")) / 200).alias(name))
