"""Properties of the queries whose output has no reference SQL, checked against brute-force versions."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from lossaudit.config import DEFAULT
from lossaudit.plans import audit, cohort, ledger, research
from lossaudit.sources.tables import Tables

from .conftest import sf_dir


def test_change_log_deltas_add_up_to_the_last_state(spark):
    led = ledger.Ledger(Tables(spark, sf_dir("0.01")), DEFAULT)
    ch = led.changes().collect()
    by = defaultdict(list)
    for r in ch:
        by[r.ticket_id].append(r)
    assert by
    for rows in by.values():
        rows.sort(key=lambda r: r.change_no)
        assert [r.change_no for r in rows] == list(range(1, len(rows) + 1))
        assert sum(r.loss_delta for r in rows) == rows[-1].losses_usd
        assert sum(r.adjusted_delta for r in rows) == rows[-1].adjusted_usd
    weekly = ledger.weekly_rollup(led.changes()).groupBy("ticket_id").agg(F.sum("loss_delta_sum").alias("s"))
    totals = {r.ticket_id: r.s for r in weekly.collect()}
    assert all(totals[t] == sum(r.loss_delta for r in rows) for t, rows in by.items())


def test_rule_check_agrees_with_the_extract(spark):
    t = Tables(spark, sf_dir("0.01"))
    a = {r.ticket_id: r.check_code for r in audit.audit_extract(t, DEFAULT).collect()}
    c = {r.ticket_id: r.check_code for r in audit.audit_rule_check(t, DEFAULT).collect()}
    assert a == c and len(a) > 0
    explained = {r.ticket_id: r.check_code for r in audit.audit_extract(t, DEFAULT, explain=True).collect()}
    assert all(code is not None for code in explained.values())
    assert all(a[k] == v for k, v in explained.items() if a[k] is not None and v != "0.1")


def test_marks_are_attached_or_reported(spark):
    rows = cohort.loaded(spark, sf_dir("0.01"))
    attached, orphans = cohort.attach_marks(rows)
    extract = rows.filter(F.col("category") == "zero_losses").filter(
        F.trim(F.col("ticket_id")).rlike("^[0-9]+$")).count()
    assert attached.count() == extract
    assert attached.filter(~F.col("matched")).filter((F.col("log") != "") | (F.col("com") != "")).count() == 0
    assert orphans.filter(F.col("log").isNull()).count() == 0


def test_research_gross_is_absolute_net(spark):
    t = Tables(spark, sf_dir("0.01"))
    c = cohort.cohort_for(spark, sf_dir("0.01"), DEFAULT)
    r = research.research_savings(t, c, DEFAULT)
    assert r.count() == c.count()
    assert r.filter(F.col("gross") != F.abs(F.col("net"))).count() == 0
    assert r.filter(F.col("n_mails") < 0).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    root = sf_dir("0.01")
    jobs = [audit.run_payment_summary, audit.run_audit_rule_check, ledger.run_recovery_rates,
            cohort.run_dedupe_reviews]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    results = []
    try:
        for n in ("1", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            spark.conf.set("spark.sql.adaptive.enabled", "false")
            results.append([sorted(map(tuple, j(spark, root).collect()), key=str) for j in jobs])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert results[0] == results[1]
