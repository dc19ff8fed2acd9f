"""Upkeep of a stored loss ledger: a run works out only the tickets whose rows can have changed.

Each ticket has a mark, a checksum over everything its ledger rows are made from: its versions, its disputes,
their booking, the exchange and recovery rates they meet, and which of their days the ledger's end has reached.
Equal marks give equal rows. So late versions, corrected bookings and moved rates are found like new versions,
and a run gives the same ledger as working everything out again.

The store at a path holds two tables. ``rows`` only grows: each run adds the rows of the tickets it worked out.
``tickets`` is a published table that names, for each ticket, its mark and the run that holds its rows. It is
switched after the rows are written, so a run that fails changes nothing for readers.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Config
from ..functions.dates import lit_date
from ..functions.money import join_usd_in_rub
from ..session import fresh_dir, work_root
from ..sources.published import newest_version, publish, read_published
from ..sources.tables import Tables
from .ledger import STATE_COLS, Ledger, with_party_rate

CARRIED = ["compensation_rate", "losses_rate", "provider_refund_rate", "created_dt"]


def checksum(*columns: Column) -> Column:
    """A hash of the columns in which NULLs count too, as a number that can be summed over any number of rows."""
    return F.xxhash64(*columns, *(c.isNull() for c in columns)).cast("decimal(38,0)")


def ticket_marks(led: Ledger) -> DataFrame:
    """(ticket_id, mark) of every ticket in the ledger's scope that has versions."""
    seen_to = lit_date(min(led.end, led.cfg.as_of))
    reached = lambda day: F.when(day <= seen_to, day)
    settings = F.lit(repr((replace(led.cfg, start=None, end=None, as_of=None), led.profile, led.start)))

    v = led.t.ticket_versions.select(
        "ticket_id", "version_id", F.col(led.profile.version_time).alias("at"), F.to_date(led.profile.version_time).alias("day"),
        *STATE_COLS, *CARRIED, F.to_date("compensation_date").alias("compensation_date"))
    v = v.join(led.scope().select("ticket_id"), "ticket_id", "left_semi")
    v = led.with_context(join_usd_in_rub(v, led.t.fx_rates, F.coalesce("compensation_date", F.to_date("created_dt"))))
    grace_ends = F.date_add("anchor", led.cfg.grace_days + 1)
    own = [F.col(c) for c in ("version_id", "at", *STATE_COLS, *CARRIED, "compensation_date", "usd_in_rub", "responsible_party", "anchor", "r")]
    versions = v.groupBy("ticket_id").agg(F.count("*").alias("n"), F.sum(checksum(*own, reached(F.col("day")), reached(grace_ends))).alias("versions"))

    d = with_party_rate(led.dispute_states().where(F.col("day") <= seen_to).withColumnRenamed("day", "state_day"), led.rates())
    own = [F.col(c) for c in ("generation", "dispute_id", "state_day", "is_active", "status_general", "sum_usd", "_r")]
    disputes = d.groupBy("ticket_id").agg(F.sum(checksum(*own, reached(F.col("next_dt")))).alias("disputes"))
    return versions.join(disputes, "ticket_id", "left").select(
        "ticket_id", F.sha2(F.concat_ws(" ", settings, "n", "versions", F.coalesce("disputes", F.lit(0))), 256).alias("mark"))


def refresh_ledger(led: Ledger, path: str) -> int:
    """Brings the ledger stored at ``path`` up to date, or starts it; returns how many tickets were worked out.

    Tickets that left the ledger's scope leave the stored one too. The rows of earlier runs stay in place; to
    be rid of those no longer used, start a ledger at a new path.
    """
    spark, run = led.t.ticket_versions.sparkSession, f"run-{uuid.uuid4().hex}"
    work_root(spark)
    index = os.path.join(path, "tickets")
    marks = ticket_marks(led)
    if newest_version(spark, index)[1]:
        before = read_published(spark, index)
        marks = marks.join(before, ["ticket_id", "mark"], "left").select("ticket_id", "mark", F.coalesce("run", F.lit(run)).alias("run"))
    else:
        marks = marks.withColumn("run", F.lit(run))
    marks = marks.checkpoint(eager=True)
    stale = marks.where(F.col("run") == run)
    led.of_tickets(stale).compressed().write.parquet(os.path.join(path, "rows", f"run={run}"))
    publish(marks, index)
    return stale.count()


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger: one row per ticket and new state, as ``Ledger.compressed`` gives them."""
    rows = spark.read.parquet(os.path.join(path, "rows"))
    return rows.join(read_published(spark, os.path.join(path, "tickets")).select("ticket_id", "run"), ["ticket_id", "run"], "left_semi").drop("run")


def run_refreshed_loss_ledger(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """The loss ledger, started as it stood a week before the end of the period and then brought up to date."""
    t, path = Tables(spark, root), fresh_dir(spark, "loss-ledger")
    refresh_ledger(Ledger(t, cfg, end=cfg.end - dt.timedelta(days=7)), path)
    refresh_ledger(Ledger(t, cfg), path)
    return read_ledger(spark, path)
