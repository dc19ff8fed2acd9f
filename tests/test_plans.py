"""Physical plan checks: no Python evaluation, no nested-loop or cartesian joins, no unpartitioned windows."""

from __future__ import annotations

import re

import pytest

from lossaudit.plans import audit, cohort, impact, ledger, watchlists

from .conftest import sf_dir

QUERIES = [
    audit.run_audit_extract, audit.run_payment_summary, audit.run_ticket_markers, watchlists.run_cancelled_extract,
    ledger.run_adjusted_loss, ledger.run_weekly_loss_extract, ledger.run_recovery_rates, cohort.run_dedupe_reviews,
    impact.run_reviewer_payment_delta, impact.run_last_edit_run_delta,
]
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_shape(spark, job):
    plan = physical(job(spark, sf_dir("0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op
    assert not re.search(r"Window \[.*\], \[\], \[", plan), "window without partitioning"


def formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = formatted(audit.run_closed_tickets_in_period(spark, sf_dir("0.001")))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    for f in ("EqualTo(product,Hotel)", "In(category, [Complaint,Incident])", "GreaterThanOrEqual(resolve_dt",
              "LessThan(resolve_dt"):
        assert f in pushed, f
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "compensation_sum" not in read and "resolve_dt" in read
