"""The jobs over the small extract with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from lossaudit.plans import (
    audit, cohort, dispute_recovery, ingest, ledger, review_priority, review_results, watchlists,
)
from lossaudit.sources.tables import Tables

from .conftest import DATA_DIR

ODD = os.path.join(DATA_DIR, "odd")
pytestmark = pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd extract")

# Each job with the columns that name one row of its result.
JOBS = {
    audit.run_audit_extract_explain: ["ticket_id"], audit.run_loss_review_queue: ["queue_pos"], watchlists.run_cancelled_extract: ["ticket_id", "item_id"],
    ledger.run_loss_change_log: ["ticket_id", "change_no"], ledger.run_late_closed_extract: ["ticket_id"],
    ingest.run_reviewer_activity_sessions: ["author_id", "session_start"], cohort.run_validate_review_exports: ["source_file", "problem"],
    cohort.run_duplicate_report: ["sources"], watchlists.run_original_bookings: ["item_id"], review_results.run_correction_sources: ["kind", "team"],
    dispute_recovery.run_dispute_recovery_curve: ["party_type", "party_name", "days"], review_priority.run_review_priority: ["ticket_id"],
}


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_odd_rows_repeat_no_result(spark, job):
    repeated = job(spark, ODD).groupBy(*JOBS[job]).count().agg(F.count("*").alias("keys"), F.max("count").alias("most")).first()
    assert repeated.keys > 0 and repeated.most == 1


def test_one_row_per_key_on_odd_rows(spark):
    t = Tables(spark, ODD)
    cur = audit.current_payments(t.payment_versions)
    assert cur.count() == t.payment_versions.select("payment_id").distinct().count()
    s = audit.run_payment_summary(spark, ODD)
    assert s.count() == s.select("ticket_id").distinct().count()
    a = audit.run_audit_extract(spark, ODD)
    assert a.count() == a.select("ticket_id").distinct().count()
