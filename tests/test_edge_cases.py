"""Hand-built edge cases for the operators. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lossaudit.config import DEFAULT
from lossaudit.operators.joins import asof_dim_join
from lossaudit.plans import audit, cohort, dataset, impact, ledger
from lossaudit.plans.rules import RULES, apply_rules
from lossaudit.sources.tables import SCHEMAS, Tables

from .conftest import sf_dir

D = Decimal
T0 = dt.datetime(2025, 10, 14, 10, 0)
REVIEWER = DEFAULT.reviewer_id


def frame(spark, name, rows):
    """A DataFrame with the declared schema of ``name``; missing columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_amendment_tolerance(spark):
    df = spark.createDataFrame([(D("450"),), (D("600"),), (None,)], "new_buy decimal(18,2)")
    got = df.select(audit.amendment_in_range(F.lit(D("500")), F.lit(D("900")), F.lit(D("1000")),
                                             F.col("new_buy"), DEFAULT).alias("r")).collect()
    assert [r.r for r in got] == [True, False, None]


def dataset_rows(n, checked, errors, mails, disputes):
    rows, i = [], 0
    err = [g for count, g in errors for _ in range(count)]
    mail = [v for count, v in mails for _ in range(count)]
    disp = [v for count, v in disputes for _ in range(count)]
    for i in range(n):
        net = err[i] if i < len(err) else 0
        rows.append((i, dt.date(2025, 8, 11), "x", None, 1 if i < checked else 0, D(net), D(abs(net)),
                     1 if net else 0, 1 if i < len(mail) else 0, D(mail[i]) if i < len(mail) else None,
                     1 if i < len(disp) else 0, D(disp[i]) if i < len(disp) else None))
    return rows


def test_golden_comparison(spark):
    schema = dataset.CONTRACT
    prev = spark.createDataFrame(dataset_rows(2000, 2000, [(520, 50), (280, -50)], [(300, 200)], [(100, 250)]), schema)
    curr = spark.createDataFrame(dataset_rows(1600, 800, [(320, 45), (160, -45)], [(200, 220)], [(96, 280)]), schema)
    rows = {r.metric: r for r in dataset.compare_periods(dataset.period_stats(prev), dataset.period_stats(curr)).collect()}
    assert len(rows) == 22
    assert rows["rvi"].before == pytest.approx(20.0) and rows["rvi"].after == pytest.approx(13.5)
    assert rows["c*"].difference == pytest.approx(-800) and rows["c*"].percent == pytest.approx(-0.5)
    assert rows["e*"].difference == pytest.approx(-160) and rows["e*"].percent == pytest.approx(-0.25)
    assert rows["m*"].difference == pytest.approx(-40) and rows["m*"].percent == pytest.approx(-1 / 6)
    assert rows["d*"].difference == pytest.approx(16) and rows["d*"].percent == pytest.approx(0.2)
    assert rows["c*"].before is None and rows["c%"].difference is None


def test_review_queue_thresholds(spark):
    s = spark.createDataFrame([(1, D("500")), (2, D("499.99")), (3, D("-50")), (4, D("-49.99"))],
                              "ticket_id bigint, losses decimal(30,2)")
    got = {r.ticket_id: (r.tier, r.queue_pos) for r in audit.loss_review_queue(s).collect()}
    assert got == {1: (1, 1), 3: (2, 2)}


def test_recovery_gate(spark):
    # (party, disputes, refunded, rejected): gives (n, rate) = (30, 0), (31, 0), (96, 0.5), (97, 0.495)
    cases = [("a", 30, 0, 0), ("b", 31, 0, 0), ("c", 96, 48, 48), ("d", 97, 48, 49)]
    rows = []
    for k, (party, n, refunded, rejected) in enumerate(cases):
        for i in range(n):
            status = "Refunded" if i < refunded else ("Not refunded" if i < refunded + rejected else "Pending")
            rows.append((dt.date(2026, 1, 5), dt.date(2026, 1, 6), True, status, 10.0, "TPP", party))
    kept = {r.party_name for r in rates_of(spark, rows, dt.date(2026, 1, 1), dt.date(2026, 2, 1))}
    assert kept == {"b", "d"}


def rates_of(spark, rows, lo, hi):
    states = spark.createDataFrame(rows, "day date, next_dt date, is_active boolean, status_general string, sum_usd double, party_type string, party_name string")
    return ledger.recovery_rates(states, F.lit(lo), F.lit(hi), DEFAULT).collect()


def test_recovery_rates_equal_a_count_of_every_day(spark):
    r, first = random.Random(7), dt.date(2026, 1, 1)
    day = lambda i: first + dt.timedelta(days=i)
    rows = []
    for _ in range(900):
        begins = r.randrange(-10, 40)
        rows.append((day(begins), day(begins + r.randrange(1, 30)), r.choice([True, True, True, None, False]), r.choice(["Refunded", "Refunded", "Not refunded", "Pending"]),
                     r.choice([None, 0.1, 0.2, 33.333, 1e6]), r.choice(["TPP", None]), r.choice(["a", "b"])))
    want = {}
    for d in map(day, range(31)):
        for party in {(x[5], x[6]) for x in rows}:
            some = [x for x in rows if x[0] <= d < x[1] and x[2] and x[4] is not None and (x[5], x[6]) == party]
            refunded, rejected = (round(sum(x[4] for x in some if x[3] == s), 2) for s in ("Refunded", "Not refunded"))
            rate = refunded / (refunded + rejected) if refunded + rejected else 0
            if len(some) > 30 and 1.96 * (rate * (1 - rate) / len(some)) ** 0.5 < 0.1:
                want[d, *party] = (len(some), pytest.approx(rate, abs=6e-4))
    got = {(x.dt, x.party_type, x.party_name): (x.n, float(x.rate)) for x in rates_of(spark, rows, first, day(30))}
    assert got == want and len(got) > 10


def test_state_collapse_first_and_consecutive(spark):
    rows = [dict(ticket_id=1, version_id=v, modified_dt=T0 + dt.timedelta(days=v), losses_sum=D(s), is_active=True,
                 source="TPP", created_dt=T0) for v, s in [(1, "10"), (2, "20"), (3, "10")]]
    tv = frame(spark, "ticket_versions", rows)
    assert ledger.collapsed_ticket_states(tv, "first").count() == 2
    assert ledger.collapsed_ticket_states(tv, "consecutive").count() == 3


def test_week_key_keeps_the_year(spark):
    ch = spark.createDataFrame([(1, 1, dt.date(2024, 3, 5)), (1, 2, dt.date(2025, 3, 4))],
                               "ticket_id bigint, change_no int, dt date")
    for c in ("losses_usd", "adjusted_usd", "pending_adj_usd", "with_frozen_usd", "payout_usd", "loss_delta",
              "adjusted_delta", "pending_adj_delta", "with_frozen_delta", "payout_delta"):
        ch = ch.withColumn(c, F.lit(D("1")).cast("decimal(30,2)"))
    assert ledger.weekly_rollup(ch).count() == 2


@pytest.mark.parametrize("weeks,end", [(1, dt.date(2025, 10, 26)), (3, dt.date(2025, 11, 9)), (5, dt.date(2025, 11, 23))])
def test_review_window(spark, weeks, end):
    c = spark.createDataFrame([(1, dt.date(2025, 10, 15), " \t")], "ticket_id bigint, state_date date, log string")
    r = impact.review_window(c, weeks).collect()[0]
    assert (r.window_start, r.window_end, r.is_checked) == (dt.date(2025, 10, 13), end, 0)


def windows(spark):
    return impact.review_window(spark.createDataFrame([(7, dt.date(2025, 10, 15), "ok")],
                                                      "ticket_id bigint, state_date date, log string"), 3)


def pv_row(v, author, paid, hours, dispute=None, active=True):
    return dict(payment_id=70, ticket_id=7, row_version_id=v, modified_by_id=author,
                modified_dt=T0 + dt.timedelta(hours=hours), version_created_at=T0 + dt.timedelta(hours=hours),
                compensation_type="Money paid", payment_type="Compensation", paid_sum=D(paid),
                paid_currency_rate=D("1"), is_active=active, is_dispute=dispute)


def test_impact_example(spark):
    pv = frame(spark, "payment_versions", [pv_row(1, 100001, "1000", 0), pv_row(2, REVIEWER, "400", 5)])
    d = impact.reviewer_payment_delta(pv, windows(spark), DEFAULT).collect()[0]
    assert d.paid_delta_rub == D("-600") and d.received_delta_rub == 0
    assert round(float(d.paid_delta_rub) / 100, 2) == -6.0


def test_dispute_flags_final_and_each(spark):
    rows = [pv_row(1, REVIEWER, "100", 0, True), pv_row(2, REVIEWER, "100", 1, False),
            pv_row(3, REVIEWER, "100", 2, True)]
    pv = frame(spark, "payment_versions", rows)
    final = impact.reviewer_dispute_flags(pv, windows(spark), DEFAULT, "final").collect()[0]
    each = impact.reviewer_dispute_flags(pv, windows(spark), DEFAULT, "each").collect()[0]
    assert (final.is_dispute, final.dispute_rub) == (1, D("100"))
    assert (each.is_dispute, each.dispute_rub) == (1, D("200"))


def test_last_edit_run(spark):
    seq = [(100001, "100"), (REVIEWER, "80"), (100001, "90"), (REVIEWER, "70"), (REVIEWER, "60")]
    pv = frame(spark, "payment_versions", [pv_row(i + 1, a, v, i) for i, (a, v) in enumerate(seq)])
    r = impact.last_edit_run_delta(pv, windows(spark), DEFAULT).collect()[0]
    assert r.delta_rub == D("-30")


def sheet_rows(spark, rows):
    base = dict(source_file="exports/2025_q4/main/review_2025_w42.csv", ticket_link="https://crm.example.test/tickets/5")
    return cohort.load_review_exports(frame(spark, "review_exports", [{**base, **r} for r in rows]))


def test_dedupe_prefers_logged_row(spark):
    rows = sheet_rows(spark, [dict(row_no=1, ticket_id="5", state_date="2025-10-13", log=" "),
                              dict(row_no=2, ticket_id="5", state_date="20.10.2025", log="fixed")])
    r = cohort.dedupe_reviews(rows).collect()[0]
    assert (r.row_no, r.n_rows) == (2, 2)


@pytest.mark.parametrize("bad", [dict(ticket_id=" "), dict(dop_check="false"),
                                 dict(ticket_link="https://elsewhere.example.test/tickets/5")])
def test_validation_blocks_the_cohort(spark, bad):
    rows = sheet_rows(spark, [dict(row_no=1, ticket_id="5", state_date="2025-10-13", log="ok"),
                              {**dict(row_no=2, ticket_id="6", state_date="2025-10-14", log="ok"), **bad}])
    with pytest.raises(cohort.CohortRejected):
        cohort.prepare_cohort(rows, "2025_q4")


@pytest.mark.parametrize("values,top,body", [([1000, 400, 100, 90], 100, 100), ([1000, 900, 100, 90], None, 100)])
def test_gap_rules(spark, values, top, body):
    rows = [(i, dt.date(2025, 1, 1), None, None, 1, D(v), D(v), 1, 0, None, 0, None) for i, v in enumerate(values)]
    ds = spark.createDataFrame(rows, dataset.CONTRACT)
    t = {r.measure: r.limit for r in dataset.top_gap_limit(ds).collect()}
    b = {r.measure: r.limit for r in dataset.body_gap_limit(ds).collect()}
    assert t["gross"] == (D(top) if top else None)
    assert b["gross"] == D(body)
    capped = {r.ticket_id: r.gross for r in dataset.cap_outliers(ds).collect()}
    assert max(capped.values()) == D(body)


def test_team_at_creation_boundaries(spark):
    teams = frame(spark, "agent_teams", [dict(agent_id=9, system_name="a", team_name="Old", team_start_at=T0),
                                         dict(agent_id=9, system_name="a", team_name="New",
                                              team_start_at=T0 + dt.timedelta(days=1))])
    t = spark.createDataFrame([(1, 9, T0 - dt.timedelta(seconds=1)), (2, 9, T0 + dt.timedelta(days=1))],
                              "ticket_id bigint, owner_id bigint, created_dt timestamp_ntz")
    got = {r.ticket_id: r.team_name for r in asof_dim_join(t, "ticket_id", "owner_id", "created_dt", teams, "agent_id",
                                                           "team_start_at", ["team_name"]).collect()}
    assert got == {1: None, 2: "New"}


def test_phrase_in_fourth_comment_does_not_mark(spark):
    tickets = frame(spark, "tickets", [dict(id=1, order_item_id=50, category="Incident", status="Closed"),
                                       dict(id=2, order_item_id=50, category="Bug report", status="Closed")])
    bodies = ["no dispute", "first", "second", "third"]
    comments = frame(spark, "ticket_comments", [dict(comment_id=i, ticket_id=2, body=b, is_active=True,
                                                     created_dt=T0 + dt.timedelta(hours=i)) for i, b in enumerate(bodies)])
    closed = spark.createDataFrame([(1, 50)], "ticket_id bigint, order_item_id bigint")
    assert audit.no_dispute_flag(closed, tickets, comments).collect()[0].no_dispute is False


def test_amendments_do_not_multiply_the_summary(spark):
    tickets = frame(spark, "tickets", [dict(id=1, product="Hotel", category="Incident", status="Closed",
                                            created_dt=T0, resolve_dt=T0 + dt.timedelta(days=2))])
    pv = frame(spark, "payment_versions", [dict(payment_id=1, ticket_id=1, row_version_id=1, modified_dt=T0,
                                                version_created_at=T0, compensation_type="Money paid",
                                                payment_type="Compensation", paid_currency="USD", paid_sum=D("100"))])
    av = frame(spark, "amendment_versions", [dict(amendment_id=i, ticket_id=1, order_item_id=1, created_dt=T0,
                                                  amount_buy=D("10")) for i in (1, 2)])
    fx = frame(spark, "fx_rates", [dict(actual_date=T0.date(), currency_from="USD", currency_to="USD",
                                        avg_rate=D("1"))])
    r = audit.payment_summary(tickets, pv, av, fx, DEFAULT).collect()[0]
    assert r.payout == D("100") and r.losses == D("100")


# ---------------------------------------------------------------- rule chain

def clean_markers():
    """A marker row that fires no alert in any segment (only the silent fall-through)."""
    return dict(ticket_id=1, segment="TPP", status="Closed", booking_type="r2r", supplier_type="wholesale",
                hotel_perimeter="global", booking_status="completed", free_cancellation_before=None, cancelled_at=None,
                is_modi=False, log_ok=False, all_business=False, paid_rub=D("0"), received_rub=D("0"),
                fault="Own fault", no_dispute=False, all_disputed=False, original_sell_rub=D("1000"),
                paid=D("0"), received=D("0"), n_payments=0, paid_client=False, has_payment=False,
                has_penalty=False, received_credit=False, ora_buy=None, original_amount_buy=D("900"),
                paid_credit=False, need_more=False, has_ora=False, ora_buy_rub=None, original_buy_rub=D("900"),
                more_rub=D("0"), need_less=False, has_ora_buy=False, in_range=None, need_full=False, penalty=None,
                has_refund=False, synced=None, need_mail=False, has_mail=False, paid_non_client=False)


BRANCHES = {
    "1.1": dict(status="Terminated", has_payment=True),
    "1.2": dict(is_modi=True),
    "1.3": dict(is_modi=True, log_ok=True),
    "1.4": dict(is_modi=True, log_ok=True, all_business=True),
    "1.5": dict(paid_rub=D("10"), fault="TPP"),
    "1.6": dict(received_rub=D("1051")),
    "1.7": dict(booking_status="cancelled", free_cancellation_before=T0, cancelled_at=T0 - dt.timedelta(days=1),
                paid=D("5")),
    "1.8": dict(has_penalty=True),
    "1.9": dict(ora_buy=D("950")),
    "1.10": dict(ora_buy=D("850")),
    "1.11": dict(booking_type="i2r"),
    "1.12": dict(need_more=True),
    "1.13": dict(need_more=True, has_ora=True),
    "1.14": dict(need_more=True, has_ora=True, ora_buy=D("900"), paid_credit=True, ora_buy_rub=D("950"),
                 more_rub=D("10")),
    "1.15": dict(need_less=True),
    "1.16": dict(need_less=True, has_ora=True, has_ora_buy=True, has_penalty=True, received_credit=True),
    "1.17": dict(need_less=True, has_ora=True),
    "1.18": dict(need_less=True, has_ora=True, has_ora_buy=True, in_range=False),
    "1.19": dict(need_full=True),
    "1.20": dict(need_full=True, has_ora=True),
    "1.21": dict(need_full=True, has_ora=True, has_penalty=True, received_credit=True, penalty=D("5")),
    "1.22": dict(has_refund=True),
    "1.23": dict(has_ora=True, synced=False),
    "1.24": dict(),
    "2.1": dict(segment="EXSTRANET", status="Terminated", has_payment=True),
    "2.2": dict(segment="EXSTRANET", booking_status="cancelled", free_cancellation_before=T0,
                cancelled_at=T0 - dt.timedelta(days=1), paid=D("5")),
    "2.3": dict(segment="EXSTRANET", need_mail=True),
    "2.4": dict(segment="EXSTRANET", paid_non_client=True),
    "2.5": dict(segment="EXSTRANET", has_mail=True),
    "2.6": dict(segment="EXSTRANET", ora_buy=D("950")),
    "2.7": dict(segment="EXSTRANET", ora_buy=D("850")),
    "2.8": dict(segment="EXSTRANET", booking_type="r2i"),
    "2.9": dict(segment="EXSTRANET", need_more=True),
    "2.10": dict(segment="EXSTRANET", need_more=True, has_ora=True),
    "2.11": dict(segment="EXSTRANET", need_more=True, has_ora=True, ora_buy=D("900"), paid_credit=True,
                 ora_buy_rub=D("950"), more_rub=D("10")),
    "2.12": dict(segment="EXSTRANET", need_less=True, in_range=False),
    "2.13": dict(segment="EXSTRANET", has_refund=True),
    "2.14": dict(segment="EXSTRANET", has_ora=True, synced=False),
    "2.15": dict(segment="EXSTRANET"),
    "3.1": dict(segment="SWITCH"),
}


def marker_frame(spark, rows):
    cols = list(clean_markers())
    data = [tuple(r[c] for c in cols) for r in rows]
    types = {c: "string" for c in cols}
    for c, v in clean_markers().items():
        if isinstance(v, bool):
            types[c] = "boolean"
        elif isinstance(v, int):
            types[c] = "bigint"
    for c in ("paid_rub", "received_rub", "original_sell_rub", "paid", "received", "ora_buy", "original_amount_buy",
              "ora_buy_rub", "original_buy_rub", "more_rub", "penalty"):
        types[c] = "decimal(30,2)"
    for c in ("in_range", "synced", "has_ora_buy"):
        types[c] = "boolean"
    for c in ("free_cancellation_before", "cancelled_at"):
        types[c] = "timestamp_ntz"
    return spark.createDataFrame(data, ", ".join(f"{c} {types[c]}" for c in cols))


def test_every_rule_branch_fires(spark):
    assert set(BRANCHES) == {r.code for rules in RULES.values() for r in rules}
    rows = [{**clean_markers(), **change, "ticket_id": i} for i, change in enumerate(BRANCHES.values())]
    got = {r.ticket_id: r.check_code for r in apply_rules(marker_frame(spark, rows), DEFAULT, explain=True).collect()}
    assert {code: got[i] for i, code in enumerate(BRANCHES)} == {code: code for code in BRANCHES}
    silent = {r.ticket_id: r.check_code for r in apply_rules(marker_frame(spark, rows), DEFAULT).collect()}
    quiet = {code for rules in RULES.values() for r in rules if r.silent for code in [r.code]}
    assert {code for i, code in enumerate(BRANCHES) if silent[i] is None} == quiet


def test_first_rule_wins_and_partial_extranet_refund_is_silent(spark):
    both = {**clean_markers(), **BRANCHES["1.1"], **BRANCHES["1.5"], "ticket_id": 1}
    partial = {**clean_markers(), "segment": "EXSTRANET", "need_less": True, "has_refund": True, "ticket_id": 2}
    got = {r.ticket_id: r.check_code for r in apply_rules(marker_frame(spark, [both, partial]), DEFAULT).collect()}
    assert got == {1: "1.1", 2: None}


def test_not_closed_is_labelled_in_explain_mode(spark):
    row = {**clean_markers(), "status": "In progress"}
    r = apply_rules(marker_frame(spark, [row]), DEFAULT, explain=True).collect()[0]
    assert r.check_code == "0.1"


def test_sparse_ledger_equals_dense(spark):
    from lossaudit.sources.tables import Tables

    from .compare import normalise
    from .conftest import sf_dir
    led = ledger.Ledger(Tables(spark, sf_dir("0.01")), DEFAULT)
    dense = normalise(tuple(r) for r in led.compressed(sparse=False).collect())
    sparse = normalise(tuple(r) for r in led.compressed(sparse=True).collect())
    assert len(dense) > 0 and dense == sparse


def test_days_of_the_ledger_are_expanded_after_the_last_shuffle(spark):
    led = ledger.Ledger(Tables(spark, sf_dir("0.001")), DEFAULT)
    for days in (led.adjusted_days(), led.exposure()):
        above, expanded, _ = days._jdf.queryExecution().executedPlan().toString().partition("Generate explode(sequence(")
        assert expanded and "Exchange" not in above and "Join" not in above


def test_a_cohort_has_one_row_per_ticket_when_sheet_rows_repeat(spark):
    # Made-up sheets that share one file name, so row numbers repeat.
    rows = [{"source_file": "exports/2026_q2/main/w1.csv", "row_no": 1, "ticket_id": str(i), "state_date": "2026-04-06",
             "ticket_link": f"{DEFAULT.link_prefixes[i % 2][0]}tickets/{i}"} for i in range(1, 31)]
    got = cohort.build_cohort(cohort.load_review_exports(frame(spark, "review_exports", rows)), DEFAULT).collect()
    assert {(r.ticket_id, r.db_type) for r in got} == {(i, DEFAULT.link_prefixes[i % 2][1]) for i in range(1, 31)} and len(got) == 30
