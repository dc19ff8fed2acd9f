"""A ledger kept up to date equals one worked out anew, whatever changed in between."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lossaudit.config import DEFAULT
from lossaudit.plans.ledger import Ledger
from lossaudit.plans.ledger_upkeep import read_ledger, refresh_ledger
from lossaudit.sources.tables import Tables

from .compare import normalise
from .conftest import sf_dir


def rows_of(df):
    return normalise(tuple(r) for r in df.select(sorted(df.columns)).collect())


def altered(spark, **changes):
    t = Tables(spark, sf_dir("0.001"))
    for name, change in changes.items():
        t._cache[name] = change(t[name]).checkpoint(eager=True)
    return t


def test_only_changed_tickets_are_worked_out_and_the_ledger_is_whole(spark, tmp_path):
    path, week = str(tmp_path / "ledger"), dt.timedelta(days=7)
    known = F.col("version_created_at") < F.lit(dt.datetime(2026, 9, 1))
    early = altered(spark, ticket_versions=lambda d: d.where(known), dispute_versions=lambda d: d.where(known))
    every = refresh_ledger(Ledger(early, end=DEFAULT.end - week), path)
    assert every > 50 and rows_of(read_ledger(spark, path)) == rows_of(Ledger(early, end=DEFAULT.end - week).compressed())

    now = Tables(spark, sf_dir("0.001"))
    new = refresh_ledger(Ledger(now), path)
    full = rows_of(Ledger(now).compressed())
    assert rows_of(read_ledger(spark, path)) == full
    assert 0 < new < every
    assert refresh_ledger(Ledger(now), path) == 0 and rows_of(read_ledger(spark, path)) == full

    # One booking's departure is corrected, one ticket's last versions are withdrawn and one ticket leaves the scope.
    ids = [r[0] for r in read_ledger(spark, path).groupBy("ticket_id").count().where("count > 1").orderBy("ticket_id").limit(3).collect()]
    item = now.tickets.where(F.col("id") == ids[0]).first().order_item_id
    last = now.ticket_versions.where(F.col("ticket_id") == ids[1]).agg(F.max("modified_dt")).first()[0]
    other = altered(
        spark, bookings=lambda d: d.withColumn("departure_date", F.when(F.col("item_id") == item, F.date_add("departure_date", 400)).otherwise(F.col("departure_date"))),
        ticket_versions=lambda d: d.where((F.col("ticket_id") != ids[1]) | (F.col("modified_dt") < F.lit(last))),
        tickets=lambda d: d.where(F.col("id") != ids[2]))
    assert 2 <= refresh_ledger(Ledger(other), path) < 10
    assert rows_of(read_ledger(spark, path)) == rows_of(Ledger(other).compressed())
