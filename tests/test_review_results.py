"""The review over all periods, followed by hand. All rows are made up."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from lossaudit.config import DEFAULT
from lossaudit.plans import cohort, review_results

from .test_audit_by_hand import rate, tables
from .test_edge_cases import clean_markers, marker_frame

RU, GLOBAL = (prefix + "tickets/" for prefix, _ in DEFAULT.link_prefixes)


def sheet(row, ticket_id, day, log="seen", link=GLOBAL, **more):
    return dict(source_file="exports/2025_q2/main/a.csv", row_no=row, ticket_id=str(ticket_id), state_date=day, log=log, ticket_link=f"{link}{ticket_id}") | more


def version(payment, n, author, paid, when):
    return dict(payment_id=payment, ticket_id=payment, row_version_id=10 * payment + n, modified_by_id=author, modified_dt=when, version_created_at=when,
                compensation_type="Money paid", payment_type="Compensation", paid_sum=D(paid), paid_currency_rate=D(50), is_active=True)


def test_bad_rows_are_set_aside_and_block_no_other(spark, tmp_path):
    day = dt.datetime(2025, 5, 20, 9)
    t = tables(spark, fx_rates=[rate(dt.datetime(2025, 5, d), "RUB", 50) for d in (20, 21, 28)], payment_versions=[
        version(1, 1, 5, 100, day), version(1, 2, DEFAULT.reviewer_id, 70, day + dt.timedelta(days=1)), version(3, 1, 5, 10, day)], review_exports=[
            sheet(1, 1, "2025-05-21"), sheet(2, 1, "2025-05-20", log=" "),  # the filled log decides
            sheet(3, 2, "28.05.2025", log=None), sheet(4, 3, "2025-05-20", link=RU),
            sheet(5, 4, "soon", link="https://elsewhere/"), sheet(6, 5, "2025-05-20", dop_check="maybe"), sheet(7, 6, "2025-05-20", dop_check=" TRUE")])
    path = str(tmp_path / "quarantine")
    trend = review_results.review_trend(review_results.reviewed_tickets(t, path))
    assert {tuple(r) for r in trend.collect()} == {
        (dt.date(2025, 5, 19), "global", 1, 1, 1, 30, -30, 30.0), (dt.date(2025, 5, 19), "ru", 1, 1, 0, 0, 0, 0.0),
        (dt.date(2025, 5, 26), "global", 1, 0, 0, 0, 0, 0.0)}
    assert {r.row_no: r.problems for r in spark.read.parquet(path).collect()} == {5: ["bad state_date", "unknown link host"], 6: ["dop_check not true"]}
    assert set(cohort.PROBLEMS) >= {"bad state_date", "unknown link host", "dop_check not true"}


def test_alerts_are_judged_by_the_corrections_they_led_to(spark):
    # 1: two alerts hold; 2: one; 3: none, and yet corrected; 4: one, not reviewed.
    rows = [clean_markers() | {"ticket_id": i, "segment": "TPP"} | more for i, more in enumerate([
        dict(status="Terminated", has_payment=True, has_ora=True, synced=False), dict(has_ora=True, synced=False), {}, dict(has_ora=True, synced=False)], start=1)]
    reviewed = spark.createDataFrame([(1, 1, 1, D(20), D(-20)), (2, 1, 0, D(0), D(0)), (3, 1, 1, D(5), D(5)), (4, 0, 0, D(0), D(0)), (9, 1, 1, D(7), D(7))],
                                     "ticket_id long, is_checked int, is_error int, gross decimal(30,2), net decimal(30,2)")
    out = review_results.alert_yield(marker_frame(spark, rows), reviewed)
    got = {r.code: tuple(r)[3:] for r in out.collect()}
    assert got["1.1"] == (1, 1, 0, 1, 1, 1.0, 20, -20) and got["1.23"] == (3, 2, 2, 2, 1, 0.5, 20, -20)
    assert got[None] == (1, 0, 0, 1, 1, 1.0, 5, 5) and got["3.1"] == (0, 0, 0, 0, 0, None, 0, 0)
    assert out.where(F.col("code") == "1.4").count() == 0
