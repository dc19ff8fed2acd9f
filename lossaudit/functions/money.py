"""Currency conversion against the daily rate table.

``fx_rates`` holds one row per (day, from, to); its size is bounded by days x
currency pairs, so it is joined as a size-checked broadcast dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast


def rates_to(fx: DataFrame, to: str, prefix: str = "fx") -> DataFrame:
    """(``{prefix}_date``, ``{prefix}_from``, ``{prefix}_rate``) of every pair into ``to``."""
    return bounded_broadcast(
        fx.filter(F.col("currency_to") == to).select(
            F.col("actual_date").alias(f"{prefix}_date"),
            F.col("currency_from").alias(f"{prefix}_from"),
            F.col("avg_rate").alias(f"{prefix}_rate"),
        ),
        label=f"rates-to-{to}",
    )


def usd_in_rub(fx: DataFrame, prefix: str = "u") -> DataFrame:
    """(``{prefix}_date``, ``{prefix}_rate``): roubles per dollar on each day."""
    return bounded_broadcast(
        fx.filter((F.col("currency_from") == "USD") & (F.col("currency_to") == "RUB")).select(
            F.col("actual_date").alias(f"{prefix}_date"), F.col("avg_rate").alias(f"{prefix}_rate")
        ),
        label="usd-in-rub",
    )


def join_pair_rate(df: DataFrame, fx: DataFrame, currency: Column, day: Column, to: str,
                   name: str, one_for_same: bool = False) -> DataFrame:
    """Left join the rate from ``currency`` into ``to`` on ``day`` as column ``name``.

    An exact date match only; a missing rate gives NULL. With ``one_for_same``
    a currency equal to ``to`` converts at 1 without a lookup.
    """
    p = f"_{name}"
    r = rates_to(fx, to, p)
    out = df.join(r, (r[f"{p}_date"] == day) & (r[f"{p}_from"] == currency), "left")
    rate = F.col(f"{p}_rate")
    if one_for_same:
        rate = F.when(currency == F.lit(to), F.lit(1).cast("decimal(12,6)")).otherwise(rate)
    return out.withColumn(name, rate).drop(f"{p}_date", f"{p}_from", f"{p}_rate")


def join_usd_in_rub(df: DataFrame, fx: DataFrame, day: Column, name: str = "usd_in_rub",
                    how: str = "left") -> DataFrame:
    """Join the USD-to-RUB rate of ``day`` as column ``name``."""
    p = f"_{name}"
    u = usd_in_rub(fx, p)
    out = df.join(u, u[f"{p}_date"] == day, how)
    return out.withColumn(name, F.col(f"{p}_rate")).drop(f"{p}_date", f"{p}_rate")


def round_half_up(c: Column, scale: int) -> Column:
    """Spark's ``round`` on decimals is half-up, which the reports expect."""
    return F.round(c, scale)
