"""Where the sources break what audit, ledger and impact rely on, counted before a run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Config
from ..sources.tables import Tables


def counted(name: str, units: DataFrame, bad: Column) -> DataFrame:
    """One row with the number of ``units`` and of those that are ``bad``."""
    return units.agg(F.count("*").alias("n_checked"), F.count_if(bad).alias("n_bad")).select(
        F.lit(name).alias("check_name"), "n_checked", "n_bad")


def differing(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, whether its rows differ: the smallest and the largest one do, so exact repeats don't count."""
    row = F.struct(*rows.columns)
    return rows.groupBy(*keys).agg((~F.min(row).eqNullSafe(F.max(row))).alias("differ"))


def ties(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per entity, whether two different versions share a ``modified_dt``."""
    return differing(versions, [*keys, "modified_dt"]).groupBy(*keys).agg(F.max("differ").alias("differ"))


def lost(versions: DataFrame, keys: Sequence[str], tickets: DataFrame) -> DataFrame:
    """Per entity, whether one of its versions names a ticket that doesn't exist."""
    pairs = versions.select(*keys, "ticket_id").distinct()
    known = tickets.select(F.col("id").alias("ticket_id"), F.lit(True).alias("known"))
    return pairs.join(known, "ticket_id", "left").groupBy(*keys).agg(F.max(F.col("known").isNull()).alias("lost"))


def source_integrity_report(t: Tables) -> DataFrame:
    """One row per check, zero counts included."""
    rates = t.fx_rates.filter("currency_from = 'USD' and currency_to = 'RUB'")
    resolved = t.tickets.select(F.to_date("resolve_dt").alias("actual_date")).filter("actual_date is not null").distinct()
    rated = rates.select("actual_date", F.lit(True).alias("rated")).distinct()
    items = t.tickets.select(F.col("order_item_id").alias("item_id")).filter("item_id is not null").distinct()
    booked = t.bookings.select("item_id", F.lit(True).alias("booked")).distinct()
    dispute = ["generation", "dispute_id"]
    checks = [
        counted("repeated item", differing(t.bookings, ["item_id"]), F.col("differ")),
        counted("repeated rate", differing(rates, ["actual_date"]), F.col("differ")),
        counted("missing rate", resolved.join(rated, "actual_date", "left"), F.col("rated").isNull()),
        counted("ticket tie", ties(t.ticket_versions, ["ticket_id"]), F.col("differ")),
        counted("payment tie", ties(t.payment_versions, ["payment_id"]), F.col("differ")),
        counted("dispute tie", ties(t.dispute_versions, dispute), F.col("differ")),
        counted("lost item", items.join(booked, "item_id", "left"), F.col("booked").isNull()),
        counted("lost payment", lost(t.payment_versions, ["payment_id"], t.tickets), F.col("lost")),
        counted("lost dispute", lost(t.dispute_versions, dispute, t.tickets), F.col("lost")),
    ]
    return reduce(DataFrame.unionByName, checks)


def run_source_integrity_report(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return source_integrity_report(Tables(spark, root))
