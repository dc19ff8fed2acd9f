"""The audit followed by hand, from payments to check codes, and the reports built on it. All rows are made up."""

import datetime as dt
from decimal import Decimal as D
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lossaudit.config import DEFAULT
from lossaudit.functions.classify import ticket_link
from lossaudit.plans import attributes, audit, loss_reviews, source_checks, watchlists
from lossaudit.sources.tables import SCHEMAS

from .test_edge_cases import frame

SOLD, EDITED, CLOSED = dt.datetime(2025, 5, 1, 9), dt.datetime(2025, 5, 20, 9), dt.datetime(2025, 5, 22, 9)


def tables(spark, **rows):
    return SimpleNamespace(**{name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS})


def ticket(i, **more):
    return dict(id=i, order_item_id=10 + i, product="Hotel", category="Incident", status="Closed", created_dt=EDITED, resolve_dt=CLOSED, owner_id=9) | more


def booking(i, **more):
    return dict(item_id=10 + i, order_id=i, supplier_code="ABC", country_name="France", brand_name="Staybird", booking_status="completed",
                legal_cell="global", currency_code="USD", created_at=SOLD, amount_sell=D(100), original_amount_sell=D(100), original_amount_buy=D(90)) | more


def payment(i, ticket_id, kind, amount, **more):
    side = "paid" if kind == "Money paid" else "received"
    return dict(payment_id=i, ticket_id=ticket_id, row_version_id=i, modified_dt=EDITED, version_created_at=EDITED, compensation_type=kind,
                payment_type="Refund" if side == "received" else "Compensation", payment_method="Card", is_active=True) | {
                    f"{side}_sum": D(amount), f"{side}_currency": "USD"} | more


def rate(day, to="USD", value=1):
    return dict(actual_date=day.date(), currency_from="USD", currency_to=to, avg_rate=D(value))


@pytest.fixture(scope="module")
def case(spark):
    out, back = "Money paid", "Money received"
    return tables(
        spark,
        tickets=[
            ticket(1, source="Client", owner_team="Modi team", subtype="Rate discrepancy", cause="Autocancel"),
            ticket(2, source="TPP"), ticket(3, source="TPP"), ticket(4),
            ticket(90, order_item_id=11, category="Bug report", source="TPP"),
        ],
        bookings=[booking(1), booking(2), booking(3), booking(4, supplier_code="EXT", original_amount_sell=D(120))],
        providers=[dict(id=1, code="ABC", name="a", kind="TPP", supplier_type="wholesale"), dict(id=2, code="EXT", name="b", kind="Direct")],
        payment_versions=[
            payment(1, 1, back, 40, payment_method="Credit line"),
            payment(2, 1, out, 30, payment_type="Additional payment", payment_method="credit line", payment_party_type="Client", is_business_decision=True),
            payment(3, 2, out, 999, row_version_id=1, modified_dt=SOLD), payment(3, 2, out, 20, row_version_id=2, payment_party_type="Hotel"),
            payment(4, 3, back, 100), payment(5, 3, out, 100), payment(6, 3, out, 30, is_dispute=True),
            payment(7, 4, back, 100), payment(8, 4, out, 5, payment_type="Loyalty points"),
        ],
        amendment_versions=[dict(amendment_id=1, ticket_id=1, order_item_id=11, created_dt=EDITED, amount_buy=D(80), is_synced=False),
                            dict(amendment_id=2, ticket_id=4, order_item_id=14, created_dt=EDITED, supplier_penalty=D(0), is_synced=True)],
        ticket_comments=[dict(comment_id=1, ticket_id=90, created_dt=EDITED, body="No dispute needed", is_active=True)],
        mail_messages=[dict(mail_id=1, ticket_id=1, created_dt=EDITED, to_emails=DEFAULT.reconciliation_mailboxes[0].upper())],
        dispute_versions=[dict(dispute_id=1, generation=1, ticket_id=2, modified_dt=EDITED, version_created_at=EDITED, is_active=True)],
        agent_teams=[dict(agent_id=9, system_name="ann", team_name="Day shift", team_start_at=SOLD)],
        fx_rates=[rate(SOLD, "RUB", 50), rate(EDITED)],
    )


def test_every_marker_is_on_for_one_ticket_and_off_for_another(case):
    got = {r.ticket_id: r.asDict() for r in audit.ticket_markers(case).select(*audit.MARKER_COLUMNS).collect()}
    on = {
        1: {"need_more", "paid_credit", "need_less", "has_refund", "received_credit", "paid_client", "has_payment", "all_business", "has_ora",
            "has_ora_buy", "is_modi", "log_ok", "no_dispute", "has_mail"},
        2: {"paid_non_client", "has_payment"},
        3: {"need_full", "has_refund", "has_payment", "all_disputed"},  # payment 5 only passes the refund on
        4: {"need_less", "need_mail", "has_refund", "has_payment", "has_ora", "has_penalty"},
    }
    flags = set.union(*on.values())
    assert {i: {f for f in flags if r[f]} for i, r in got.items()} == on
    amounts = ("more_rub", "less_rub", "n_payments", "paid", "paid_rub", "received", "received_rub")
    assert {i: tuple(r[c] for c in amounts) for i, r in got.items()} == {
        1: (1500, 2000, 2, 30, 1500, 40, 2000), 2: (0, 0, 1, 20, 1000, 0, 0), 3: (0, 0, 3, 130, 6500, 100, 5000), 4: (0, 0, 1, 0, 0, 100, 5000)}
    assert {i: (r["fault"], r["synced"], r["ora_buy"], r["penalty"], r["in_range"]) for i, r in got.items()} == {
        1: ("TPP", False, 80, None, False), 2: ("TPP", None, None, None, None), 3: ("TPP", None, None, None, None), 4: ("Empty", True, None, 0, None)}


def test_audit_from_payments_to_check_code(case):
    rows = {r.ticket_id: r for r in audit.audit_extract(case).collect()}
    assert {i: r.check_code for i, r in rows.items()} == {1: None, 2: "1.5", 3: "1.19", 4: "2.3"}
    assert {r.ticket_id: r.check_code for r in audit.audit_extract(case, explain=True).collect()}[1] == "1.4"
    r = rows[2]
    assert (r.payout, r.refund, r.losses, r.business_unit, r.owner, r.team_name, r.has_dispute, r.type_of_booking) == (
        20, 0, 20, "Consolidator", "ann", "Day shift", True, "i2i")
    assert r.ticket_link == "https://crm.example.test/tickets/2"


def test_links_lead_to_the_bookings_perimeter(spark):
    cells = spark.createDataFrame([("ru",), ("global",), (None,)], "cell string")
    got = [r[0] for r in cells.select(ticket_link(F.lit(5), F.col("cell"), DEFAULT)).collect()]
    assert got == ["https://crm-ru.example.test/tickets/5", "https://crm.example.test/tickets/5", "https://crm.example.test/tickets/5"]


def test_payments_are_limited_to_the_tickets_before_the_latest_version_is_picked(case):
    current = audit.current_payments_of(case.payment_versions, case.tickets.select(F.col("id").alias("ticket_id")).filter("ticket_id = 2"))
    assert [(r.payment_id, r.paid_sum) for r in current.collect()] == [(3, 20)]
    plan = current._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [payment_id") < plan.rindex("Join LeftSemi")


def test_terminated_reports_neither_mark_nor_prevent(spark):
    report = lambda i, item, **more: ticket(i, order_item_id=item, category="Bug report", resolve_dt=None) | more
    comment = lambda i, body: dict(comment_id=i, ticket_id=i, created_dt=EDITED, body=body, is_active=True)
    t = tables(spark, tickets=[
        ticket(1), ticket(2), ticket(3),
        report(91, 11, status="Terminated"),  # ticket 1: the only report is dead
        report(92, 12), report(93, 12, status="Terminated"),  # ticket 2: the live one is marked, the dead one isn't
        report(94, 13), report(95, 13),  # ticket 3: one of two isn't marked
    ], ticket_comments=[comment(91, "no dispute"), comment(92, "No Dispute needed"), comment(93, "ask them"), comment(94, "no dispute"), comment(95, "ask them")])
    closed = audit.closed_in_period(t.tickets, DEFAULT.start, DEFAULT.end)
    got = {r.ticket_id: r.no_dispute for r in audit.no_dispute_flag(closed, t.tickets, t.ticket_comments).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_refund_is_compared_with_the_amended_price_in_roubles(spark):
    # Buy 900, sell 1000, refund 500, in dollars at 50 roubles on the day of the order and at 70 on the day of the refund.
    sold = dict(original_amount_buy=D(900), original_amount_sell=D(1000))
    refund = lambda i, **more: payment(i, i, "Money received", 500, payment_method="Credit line", received_currency_rate=D(70)) | more
    amended = lambda i, **more: dict(amendment_id=i, ticket_id=i, order_item_id=10 + i, created_dt=EDITED) | more
    t = tables(
        spark, fx_rates=[rate(SOLD, "RUB", 50), rate(EDITED, "RUB", 70)], tickets=[ticket(i) for i in range(1, 8)],
        providers=[dict(id=1, code="ABC", name="a", kind="TPP"), dict(id=2, code="EXT", name="b", kind="Direct")],
        bookings=[booking(i, **sold) for i in (1, 2, 3, 4, 6)] + [booking(5, supplier_code="EXT", **sold)],
        payment_versions=[refund(1), refund(2), refund(3), refund(4), refund(5), refund(6, payment_type="Deposit"), refund(7)],
        amendment_versions=[amended(1, amount_buy=D(450)), amended(2, amount_buy=D(600)), amended(3), amended(4, supplier_penalty=D(450)),
                            amended(5, supplier_penalty=D(450)), amended(6, amount_buy=D(450)), amended(7, amount_buy=D(450))])
    closed = audit.closed_in_period(t.tickets, DEFAULT.start, DEFAULT.end)
    found = audit.amendment_range_check(closed, t.payment_versions, t.amendment_versions, t.bookings, t.providers, t.fx_rates)
    # 4: a third party's penalty stands for the new price, 5: a hotel's doesn't; 6: no refund; 7: no booking.
    assert {r.ticket_id: r.in_range for r in found.collect()} == {1: True, 2: False, 3: None, 4: True, 5: None, 6: False, 7: None}


def test_third_tier_holds_the_other_alerts(spark):
    rows = [(1, D(600), None), (2, D(-60), None), (3, D(10), "2.3"), (4, D(100), "1.5"), (5, D(20), None)]
    extract = spark.createDataFrame(rows, "ticket_id long, losses decimal(30,2), check_code string").selectExpr(
        "*", "'TPP' segment", "'' check_message", "'' ticket_link")
    got = [(r.queue_pos, r.ticket_id, r.tier) for r in audit.review_queue(extract).orderBy("queue_pos").collect()]
    assert got == [(1, 1, 1), (2, 2, 2), (3, 4, 3), (4, 3, 3)]


def test_complaints_go_to_whoever_caused_them(spark):
    def complaint(i, cause, **more):
        return ticket(i, category="Complaint", type="Service", subtype="Request", source="Client processes", cause=cause) | more

    def rule(i, cause, party, type_="Service", subtype=None, source=None):
        return dict(id=i, type=type_, subtype=subtype, source=source, cause=cause, party=party)
    t = tables(
        spark, bookings=[booking(1, brand_name="Tripnest"), *(booking(i) for i in range(2, 9))],
        complaint_rules=[
            rule(10, "Other", "Customer", subtype="Request", source="Client processes"), rule(20, "Other", "Workflow", subtype="Request"), rule(30, "Other", "TPP"),
            rule(40, "Autocancel", "Supply", type_="Product"), rule(50, "Autocancel", "Product", type_="Product", subtype="Request")],
        tickets=[
            complaint(1, "Other"), complaint(2, "Other"),  # all three rules match, the first decides
            complaint(3, "Other", source=None), complaint(4, "Other", subtype="Incident"),  # any source, any subtype
            complaint(5, "Autocancel", type="Product"),  # the wider rule comes first
            complaint(6, "Autocancel"), complaint(7, None), ticket(8, type="Service", cause="Other", source="TPP")])
    got = {r.ticket_id: r.attributed_source for r in attributes.complaint_attribution(t.tickets, t.bookings, t.complaint_rules).collect()}
    assert got == {1: "Guest (Complaint)", 2: "Partner (Complaint)", 3: "Workflow (Complaint)", 4: "TPP (Complaint)", 5: "Supply (Complaint)",
                   6: "Client processes", 7: "Client processes"}
    kept = attributes.with_complaint_source(t.tickets.withColumn("brand_name", F.lit("x")), t.complaint_rules, "source")
    assert {r.id: r.source for r in kept.collect()}[8] == "TPP"


def test_losses_restated_after_the_month(spark):
    june = dt.datetime(2025, 6, 2, 9)
    t = tables(spark, tickets=[ticket(1), ticket(2)], fx_rates=[rate(EDITED), rate(june)], payment_versions=[
        payment(1, 1, "Money paid", 100), payment(1, 1, "Money paid", 60, row_version_id=2, modified_dt=june, version_created_at=june)])
    assert [tuple(r) for r in loss_reviews.loss_restatement(t).collect()] == [(dt.date(2025, 5, 1), 2, 100, 60, -40, 1)]


def test_next_follow_up_starts_at_the_first_pending_cancellation(spark):
    days = {1: 23, 2: 25, 3: 29}
    t = tables(
        spark, fx_rates=[rate(EDITED)], tickets=[ticket(i, compensation_sum=D(10)) for i in days],
        bookings=[booking(i, booking_status="cancelled", cancellation_reason="user", cancelled_at=dt.datetime(2025, 5, d),
                          free_cancellation_before=dt.datetime(2025, 6, 1)) for i, d in days.items()],
        payment_versions=[payment(i, i, "Money paid", 10) for i in days] + [
            payment(4, 1, "Money received", 10), payment(5, 2, "Money received", 10, is_active=False)])
    got = {r.ticket_id: (r.outstanding, r.is_pending, r.next_start.day) for r in watchlists.cancelled_follow_up(t).collect()}
    assert got == {1: (0, False, 25), 2: (10, True, 25), 3: (10, True, 25)}


def test_unclaimed_losses_per_supplier(spark):
    t = tables(
        spark, fx_rates=[rate(EDITED)], tickets=[ticket(i, source="TPP") for i in (1, 2, 3, 4)] + [ticket(5, source="Client")],
        bookings=[booking(1, supplier_code=" abc"), booking(2), booking(3, supplier_code=" "), booking(4), booking(5)],
        payment_versions=[payment(i, i, "Money paid", 10 * i) for i in (1, 2, 3, 4, 5)],
        dispute_versions=[dict(dispute_id=1, generation=1, ticket_id=4, modified_dt=EDITED, version_created_at=EDITED, is_active=True)])
    got = {tuple(r) for r in loss_reviews.by_supplier(loss_reviews.unclaimed_tickets(t)).collect()}
    assert got == {("ABC", 2, 30, 20, CLOSED.date()), (None, 1, 30, 30, CLOSED.date())}


def test_marks_without_an_audited_ticket(spark):
    def mark(row, ticket_id, day, log="seen"):
        return dict(source_file="exports/2025_q2/main/a.csv", row_no=row, ticket_id=ticket_id, state_date=day, log=log)
    t = tables(spark, fx_rates=[rate(EDITED)], tickets=[ticket(1), ticket(2)], payment_versions=[payment(1, 1, "Money paid", 10)], review_exports=[
        mark(1, " 1", "2025-05-21"), mark(2, "1", "28.05.2025"), mark(3, "2", "2025-05-21"), mark(4, "7", "2025-05-21"), mark(5, "8", "2025-05-21", " ")])
    got = {(r.week.day, r.ticket_id, r.reason) for r in loss_reviews.unmatched_review_marks(t).collect()}
    assert got == {(26, 1, "other week"), (19, 2, "not audited"), (19, 7, "unknown ticket")}


def test_source_report_counts_each_broken_unit_once(spark):
    tie = payment(1, 1, "Money paid", 10)
    t = tables(
        spark, tickets=[ticket(1), ticket(2, order_item_id=None)], bookings=[booking(1), booking(1, order_id=5), booking(2), booking(2)],
        fx_rates=[rate(SOLD, "RUB", 50), rate(SOLD, "RUB", 51)],
        payment_versions=[tie, tie | {"row_version_id": 2}, payment(2, 2, "Money paid", 5), payment(2, 2, "Money paid", 5), payment(3, 77, "Money paid", 5)])
    got = {r.check_name: (r.n_checked, r.n_bad) for r in source_checks.source_integrity_report(t).collect()}
    assert got == {
        "repeated item": (2, 1), "repeated rate": (1, 1), "missing rate": (1, 1), "ticket tie": (0, 0), "payment tie": (3, 1),
        "dispute tie": (0, 0), "lost item": (1, 0), "lost payment": (3, 1), "lost dispute": (0, 0)}
