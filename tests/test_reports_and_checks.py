"""Hand-worked cases of the reports, the sheets and the checks that must be able to fail. All rows are made up."""

import datetime as dt
import os
import tempfile
from dataclasses import replace
from decimal import Decimal as D
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lossaudit.config import DEFAULT, LATE_CLOSED, WEEKLY
from lossaudit.plans import cohort, dataset, ingest, ledger, research
from lossaudit.sources.review_files import read_review_files
from lossaudit.sources.tables import SCHEMAS, Tables

from .conftest import sf_dir

SHEET = "source_file string, row_no int, category string, ticket_id string, log string, com string, min_weekly_change_counter string, dop_check string, ticket_link string"


def test_a_ticket_marked_in_two_weeks_keeps_both_marks(spark):
    sheet = lambda kind, week: f"exports/2025_q4/{kind}/{week}.csv"
    rows = [
        (sheet("zero_losses", "w1"), 1, "zero_losses", "5", None, None), (sheet("zero_losses", "w2"), 1, "zero_losses", "5", None, None),
        (sheet("main", "w1"), 1, "main", "5", "first", None), (sheet("main", "w2"), 1, "main", " 5", None, "only a comment"),
        (sheet("main", "w2"), 2, "main", "6", "lost", None),
    ]
    attached, orphans = cohort.attach_marks(spark.createDataFrame([(*r, "1", None, None) for r in rows], SHEET))
    assert sorted((r.source_file[-6:], r.log, r.com) for r in attached.collect()) == [("w1.csv", "first", ""), ("w2.csv", "", "only a comment")]
    assert [(r.ticket_id, r.log) for r in orphans.collect()] == [(6, "lost")]


def test_bad_rows_are_all_reported_and_fail_only_when_strict(spark):
    rows = spark.createDataFrame([(f"exports/q/misc/{i}.csv", 1, "misc", str(i), None, None, "1", None, "http://other/") for i in range(60)], SHEET)
    assert cohort.select_review_rows(rows).count() == 0 and cohort.route_perimeter(rows).count() == 60
    for job in (cohort.select_review_rows, cohort.route_perimeter):
        with pytest.raises(cohort.CohortRejected, match="60"):
            job(rows, strict=True)


def test_sheets_with_different_headers_load_by_name(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="headers-"), "exports")
    os.makedirs(root)
    for name, text in (("a.csv", "ticket_id,log,comm,resolve_date\n1,done,note,2025-01-02\n"), ("b.csv", "Com, ticket_id ,extra,log\nx,2,?,ok\n")):
        with open(os.path.join(root, name), "w", encoding="utf-8") as f:
            f.write(text)
    a, b = read_review_files(spark, root).orderBy("source_file").collect()
    assert (a.ticket_id, a.log, a.comm, a.resolve_date, a.state_date, a.row_no) == ("1", "done", "note", "2025-01-02", None, 1)
    assert (b.ticket_id, b.log, b.com, b.ticket_link) == ("2", "ok", "x", None)


def test_dataset_checks_fail(spark):
    good = spark.createDataFrame([], dataset.CONTRACT)
    assert dataset.stack_parts({"global": good, "ru": good}).count() == 0
    with pytest.raises(dataset.ContractViolation):
        dataset.stack_parts({"global": good})
    for bad in (good.withColumn("more", F.lit(1)), good.select(*reversed(good.columns)), good.drop("net")):
        with pytest.raises(dataset.ContractViolation):
            dataset.stack_parts({"global": good, "ru": bad})


def test_moved_ticket_and_backfill_of_the_daily_summary(spark):
    t, day = Tables(spark, sf_dir("0.001")), dt.date(2025, 3, 1)
    parts = {n: getattr(t, n) for n in ("payment_versions", "amendment_versions", "fx_rates")}
    out = tempfile.mkdtemp(prefix="daily-")
    run = lambda tickets, a, b, **k: ingest.payment_summary_daily_increment(SimpleNamespace(spark=spark, tickets=tickets, **parts), out, a, b, **k)
    paid = ingest.payment_summary(t.tickets, *parts.values(), DEFAULT).select(F.col("ticket_id").alias("id")).limit(1)
    one = t.tickets.join(paid, "id", "left_semi").select(*t.tickets.columns)
    moved = lambda d: one.withColumn("resolve_dt", F.lit(dt.datetime.combine(d, dt.time(9))).cast("timestamp_ntz"))
    later = day + dt.timedelta(days=400)
    assert run(moved(later), later, later).count() == 1
    assert {r.resolve_date for r in run(moved(day), day, day).collect()} == {later, day}
    again = run(moved(day), later, later, resume=False).collect()
    assert [r.resolve_date for r in again] == [day]


def test_payout_without_a_refund_amount_keeps_its_delta(spark):
    at = lambda d: dt.datetime(2025, 1, d)
    row = dict.fromkeys(SCHEMAS["payment_versions"].fieldNames()) | dict(
        payment_id=1, ticket_id=7, payment_type="Refund", is_active=True, compensation_type="Money paid", paid_currency_rate=D(2), version_created_at=at(1))
    rows = [row | dict(row_version_id=1, modified_by_id=1, modified_dt=at(1), paid_sum=D(100)),
            row | dict(row_version_id=2, modified_by_id=DEFAULT.reviewer_id, modified_dt=at(2), paid_sum=D(40))]
    windows = spark.createDataFrame([(7, at(1).date(), at(1).date(), at(9).date())], "ticket_id long, state_date date, window_start date, window_end date")
    d = research.payment_delta(spark.createDataFrame([tuple(r[c] for c in row) for r in rows], SCHEMAS["payment_versions"]), windows, DEFAULT).collect()[0]
    assert (d.payout_delta_rub, d.refund_delta_rub, d.payment_delta_rub) == (-120, 0, -120)


def changes_of(spark, profile, states):
    """The numbered changes of one ticket from (day, loss in USD)."""
    columns = ["adjusted_usd", "losses_usd", "payout_usd", "frozen_usd", "pending_adj_usd"]
    rows = [(1, d, D(loss), D(loss), D(0), D(0), D(0), d, False, "TPP", "x") for d, loss in states]
    states = spark.createDataFrame(rows, "ticket_id long, dt date, " + ", ".join(f"{c} decimal(30,2)" for c in columns)
                                   + ", compensation_date date, has_dispute boolean, source string, responsible_party string")
    return ledger.Ledger.changes(SimpleNamespace(profile=profile, compressed=lambda: states))


def test_weekly_report_shows_the_week_of_the_first_change(spark):
    monday = dt.date(2026, 8, 3)
    changes = changes_of(spark, WEEKLY, [(monday, "10"), (monday + dt.timedelta(days=2), "15"), (monday + dt.timedelta(days=9), "90")])
    t = Tables(spark, sf_dir("0.001"))
    led = lambda start: SimpleNamespace(t=t, cfg=DEFAULT, profile=replace(WEEKLY, complaint_attribution=False), start=start, end=dt.date(2026, 12, 31))
    r = ledger.ticket_report(led(monday), changes, owner=False).collect()[0]
    assert (r.week, r.last_dt, r.losses_usd, r.loss_delta_sum, r.min_weekly_change_counter) == (monday, monday + dt.timedelta(days=2), 15, 15, 1)
    assert ledger.ticket_report(led(monday + dt.timedelta(days=7)), changes, owner=False).count() == 0


def test_late_closed_ignores_changes_below_half_a_dollar(spark):
    states = [(dt.date(2026, 1, 5), "10"), (dt.date(2026, 2, 5), "10.30"), (dt.date(2026, 3, 5), "12")]
    assert [r.dt.month for r in changes_of(spark, LATE_CLOSED, states).orderBy("dt").collect()] == [1, 3]
    assert changes_of(spark, WEEKLY, states).count() == 3
