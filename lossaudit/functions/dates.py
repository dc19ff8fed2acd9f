"""Calendar expressions: Monday weeks, sheet date parsing, calendar spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import trim_ws


def monday(c: Column) -> Column:
    """Monday on or before the date."""
    return F.to_date(F.date_trunc("week", F.to_timestamp(F.to_date(c))))


def month_start(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def parse_sheet_date(c: Column) -> Column:
    """A date typed as yyyy-mm-dd or dd.mm.yyyy (after trimming); anything else is NULL."""
    t = trim_ws(c)
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
    dmy = F.when(t.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_timestamp(t, F.lit("dd.MM.yyyy")))
    return F.to_date(F.coalesce(iso, dmy))


def lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def calendar(spark: SparkSession, start: dt.date, end: dt.date, lookback_months: int = 0) -> DataFrame:
    """One row per day (column ``dt``) from ``start`` minus the look-back to ``end``.

    Generated by ``sequence`` on one row: its size is bounded by the span in
    days, not by data volume.
    """
    first = F.add_months(lit_date(start), -lookback_months)
    return spark.range(1).select(F.explode(F.sequence(first, lit_date(end))).alias("dt"))
