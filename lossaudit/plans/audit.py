"""Daily audit of closed tickets that moved money.

The audit selects closed Hotel incidents and complaints, gathers evidence
per ticket (current payments, the current price amendment, linked reports,
comments, mails, disputes, the owner's team), reduces it to thirty markers
and applies an ordered rule chain per supplier segment. Every side table is
keyed by ticket and reduced before it is joined, so the joins are
ticket-to-ticket and shuffle once on ``ticket_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Config
from ..functions import classify as C
from ..functions.dates import lit_date
from ..functions.money import join_pair_rate
from ..functions.text import contains_any
from ..operators.joins import asof_dim_join, bounded_broadcast, restrict_to
from ..operators.ranking import global_row_number
from ..operators.versions import current_amendment, current_disputes, current_payments, current_payments_of, top_n_per_key
from ..session import work_root
from ..sources.tables import Tables
from .rules import apply_rules

DEC = "decimal(30,2)"
DEC8 = "decimal(38,8)"


# ---------------------------------------------------------------- selection

def is_closed_in_period(start: dt.date, end: dt.date) -> Column:
    """Hotel incidents and complaints resolved in [start, end + 1 day); status is not tested."""
    return (
        (F.col("product") == "Hotel")
        & F.col("category").isin("Incident", "Complaint")
        & (F.col("resolve_dt") >= F.to_timestamp(lit_date(start)))
        & (F.col("resolve_dt") < F.to_timestamp(F.date_add(lit_date(end), 1)))
    )


def closed_in_period(tickets: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return tickets.filter(is_closed_in_period(start, end)).select(
        F.col("id").alias("ticket_id"), "order_item_id", "category", "status", "source", "resolve_dt")


def cash_payments(payments: DataFrame, cfg: Config, active_only: bool = False) -> DataFrame:
    """Payments of a known, non-loyalty type (a NULL type is dropped too)."""
    out = payments.filter(F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(*cfg.loyalty_types))
    if active_only:
        out = out.filter(F.col("is_active") == F.lit(True))
    return out


def payment_amounts(current: DataFrame, fx: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Cash payments that moved money, with their USD ``payout`` or ``refund``.

    Each converts at its edit day's rate, ``round(abs(x * rate), 2)``; without a rate it is NULL.
    """
    paid = F.col("compensation_type") == "Money paid"
    recv = F.col("compensation_type") == "Money received"
    cp = cash_payments(current, cfg).filter((paid & (F.col("paid_sum") > 0)) | (recv & (F.col("received_sum") > 0)))
    cp = cp.withColumn("_cur", F.when(paid, F.col("paid_currency")).otherwise(F.col("received_currency")))
    cp = join_pair_rate(cp, fx, F.col("_cur"), F.to_date("modified_dt"), "USD", "usd_rate")
    amount = F.when(paid, F.col("paid_sum")).otherwise(F.col("received_sum"))
    usd = F.round(F.abs(amount * F.col("usd_rate")), 2)
    return cp.withColumns({"payout": F.when(paid, usd), "refund": F.when(recv, usd)})


def payment_summary(tickets: DataFrame, payment_versions: DataFrame, amendment_versions: DataFrame,
                    fx: DataFrame, cfg: Config = DEFAULT, start: dt.date | None = None,
                    end: dt.date | None = None, current: DataFrame | None = None) -> DataFrame:
    """USD payout, refund and losses per closed ticket with money movement or an amendment.

    Amendments only qualify a ticket; they are reduced to one flag per
    ticket first, so they never multiply the sums. ``current`` may pass the
    already computed current payments of the closed tickets.
    """
    closed = closed_in_period(tickets, start or cfg.start, end or cfg.end).select("ticket_id")
    if current is None:
        current = current_payments_of(payment_versions, closed)
    sums = payment_amounts(current, fx, cfg).groupBy("ticket_id").agg(
        F.coalesce(F.sum("payout"), F.lit(0)).alias("payout"), F.coalesce(F.sum("refund"), F.lit(0)).alias("refund"))
    amended = restrict_to(amendment_versions, closed, "ticket_id").filter(
        ~F.coalesce(F.col("is_row_deleted"), F.lit(False))
        & (F.col("amount_buy").isNotNull() | F.col("amount_sell").isNotNull() | F.col("supplier_penalty").isNotNull())
    ).select("ticket_id").distinct()
    keys = sums.select("ticket_id").unionByName(amended).distinct()
    out = keys.join(sums, "ticket_id", "left").select(
        "ticket_id",
        F.coalesce(F.col("payout"), F.lit(0)).cast(DEC).alias("payout"),
        F.coalesce(F.col("refund"), F.lit(0)).cast(DEC).alias("refund"),
    )
    return out.withColumn("losses", (F.col("payout") - F.col("refund")).cast(DEC))


def loss_review_queue(summary: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Tier 1 (losses >= upper, largest first) then tier 2 (losses <= lower, most negative first)."""
    tier = (F.when(F.col("losses") >= F.lit(cfg.review_upper), 1)
            .when(F.col("losses") <= F.lit(cfg.review_lower), 2))
    q = summary.select("ticket_id", "losses", tier.cast("int").alias("tier")).filter(F.col("tier").isNotNull())
    # Tier 1 sorts by -losses, tier 2 by +losses: one ascending key for both.
    key = F.when(F.col("tier") == 1, -F.col("losses")).otherwise(F.col("losses"))
    q = q.withColumn("_key", key)
    return global_row_number(q, [F.col("tier"), F.col("_key"), F.col("ticket_id")], "queue_pos").select(
        "ticket_id", "losses", "tier", F.col("queue_pos").cast("int"))


# ---------------------------------------------------------------- context

def provider_by_code(providers: DataFrame) -> DataFrame:
    """One row per provider code (codes are unique in practice; this keeps joins from fanning out)."""
    p = providers.groupBy("code").agg(
        F.min("kind").alias("provider_kind"), F.min("supplier_type").alias("supplier_type"))
    return bounded_broadcast(p, label="providers-by-code")


def booking_classification(bookings: DataFrame, providers: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    b = bookings.join(provider_by_code(providers), F.col("supplier_code") == F.col("code"), "left")
    return b.select(
        "item_id",
        C.booking_type(F.col("legal_cell"), F.col("supplier_code"), F.col("country_name"), cfg).alias("booking_type"),
        C.segment(F.col("supplier_code"), F.col("provider_kind")).alias("segment"),
        C.hotel_perimeter(F.col("country_name"), cfg).alias("hotel_perimeter"),
    )


def classified_bookings(bookings: DataFrame, providers: DataFrame, cfg: Config) -> DataFrame:
    """Bookings with provider attributes, booking type, segment and hotel perimeter."""
    b = bookings.join(provider_by_code(providers), F.col("supplier_code") == F.col("code"), "left").drop("code")
    return (b.withColumn("booking_type", C.booking_type(F.col("legal_cell"), F.col("supplier_code"),
                                                        F.col("country_name"), cfg))
            .withColumn("segment", C.segment(F.col("supplier_code"), F.col("provider_kind")))
            .withColumn("hotel_perimeter", C.hotel_perimeter(F.col("country_name"), cfg)))


def business_unit(tickets: DataFrame, bookings: DataFrame, providers: DataFrame, cfg: Config = DEFAULT,
                  legacy: bool = False) -> DataFrame:
    b = classified_bookings(bookings, providers, cfg)
    t = tickets.join(b, tickets["order_item_id"] == b["item_id"], "inner")
    return t.select(F.col("id").alias("ticket_id"),
                    C.business_unit(F.col("source"), F.col("segment"), F.col("brand_name"), cfg, legacy)
                    .alias("business_unit"))


def modification_flags(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        F.col("id").alias("ticket_id"),
        C.is_modification_team(F.col("owner_team")).alias("is_modi"),
        C.modification_log_ok(F.col("owner_team"), F.col("subtype"), F.col("source"), F.col("cause")).alias("log_ok"),
    )


def reconciliation_mail_tickets(mail_messages: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    hit = F.coalesce(contains_any(F.col("to_emails"), cfg.reconciliation_mailboxes, ignore_case=True), F.lit(False))
    return mail_messages.filter(hit).select("ticket_id").distinct().withColumn("has_mail", F.lit(True))


def has_active_dispute(closed: DataFrame, dispute_versions: DataFrame) -> DataFrame:
    cur = current_disputes(dispute_versions, generation=1)
    active = cur.filter(F.col("is_active") == F.lit(True)).select("ticket_id").distinct().withColumn("_d", F.lit(True))
    return closed.select("ticket_id").join(active, "ticket_id", "left").select(
        "ticket_id", F.coalesce(F.col("_d"), F.lit(False)).alias("has_dispute"))


def recent_distinct_comments(comments: DataFrame, n: int = 3) -> DataFrame:
    """Newest ``n`` distinct active comment bodies per ticket, rank 1 the newest."""
    live = comments.filter((F.col("is_active") == F.lit(True)) & F.col("body").isNotNull())
    per_body = live.groupBy("ticket_id", "body").agg(F.max("created_dt").alias("last_created_dt"))
    out = top_n_per_key(per_body, ["ticket_id"], [F.col("last_created_dt").desc(), F.col("body").asc()], n)
    return out.select("ticket_id", "body", "last_created_dt", F.col("rank").cast("int"))


def linked_tickets(tickets: DataFrame, category: str | None = None) -> DataFrame:
    """Ordered pairs of distinct tickets on the same order item; the linked one is not Terminated."""
    a = tickets.select(F.col("id").alias("ticket_id"), "order_item_id").filter(F.col("order_item_id").isNotNull())
    b = tickets.filter(F.coalesce(F.col("status") != "Terminated", F.lit(True))).select(
        F.col("id").alias("linked_ticket_id"), F.col("order_item_id").alias("_item"),
        F.col("category").alias("linked_category"), F.col("source").alias("linked_source"),
        F.col("outcome").alias("linked_outcome"))
    if category is not None:
        b = b.filter(F.col("linked_category") == category)
    j = a.join(b, (a["order_item_id"] == b["_item"]) & (a["ticket_id"] != b["linked_ticket_id"]), "inner")
    return j.select("ticket_id", "linked_ticket_id", "order_item_id", "linked_category", "linked_source",
                    "linked_outcome")


def no_dispute_flag(closed: DataFrame, tickets: DataFrame, comments: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """True when every live linked bug report with comments says no dispute should be opened.

    Terminated reports count for nothing. Reports are counted per order item
    (with comments, and marked), and a ticket subtracts itself, so no ticket
    pairs are formed.
    """
    live = F.coalesce(F.col("status") != "Terminated", F.lit(True))
    reports = tickets.filter((F.col("category") == "Bug report") & live).select(
        F.col("id").alias("report_id"), F.col("order_item_id").alias("_item"))
    recent = recent_distinct_comments(restrict_to(comments, reports.withColumnRenamed("report_id", "ticket_id"),
                                                  "ticket_id"), 3)
    marked = recent.groupBy("ticket_id").agg(
        F.max(F.coalesce(contains_any(F.lower(F.col("body")), cfg.no_dispute_phrases), F.lit(False)).cast("int"))
        .alias("marked")).withColumnRenamed("ticket_id", "report_id")
    rep = reports.join(marked, "report_id", "inner").filter(F.col("_item").isNotNull())
    per_item = rep.groupBy("_item").agg(F.count(F.lit(1)).alias("n_rep"), F.sum("marked").alias("n_marked"))
    c = closed.select("ticket_id", "order_item_id")
    j = c.join(per_item, c["order_item_id"] == per_item["_item"], "left").join(
        rep.select(F.col("report_id").alias("ticket_id"), F.col("marked").alias("self_marked")), "ticket_id", "left")
    is_rep = F.col("self_marked").isNotNull()
    others = F.coalesce(F.col("n_rep"), F.lit(0)) - is_rep.cast("long")
    others_marked = F.coalesce(F.col("n_marked"), F.lit(0)) - F.coalesce(F.col("self_marked"), F.lit(0))
    return j.select("ticket_id", ((others > 0) & (others_marked == others)).alias("no_dispute"))


MISMATCH_CLEARS_US = ("No mismatch on our side", "No API mismatch on our side")


def fault_party(closed: DataFrame, tickets: DataFrame) -> DataFrame:
    """Counterparty source itself, 'Empty' for no source, else 'TPP' when a linked report blames the supplier.

    Blaming reports (live bug reports from TPP, or mismatch reports clearing
    our side) are counted per order item; a ticket subtracts itself, so no
    ticket pairs are formed.
    """
    live = F.coalesce(F.col("status") != "Terminated", F.lit(True))
    blames = live & (((F.col("category") == "Bug report") & (F.col("source") == "TPP"))
                     | ((F.col("category") == "Mismatch report") & F.col("outcome").isin(*MISMATCH_CLEARS_US)))
    flagged = tickets.filter(F.col("order_item_id").isNotNull()).select(
        F.col("id").alias("ticket_id"), F.col("order_item_id").alias("_item"),
        F.coalesce(blames, F.lit(False)).cast("int").alias("b"))
    per_item = flagged.groupBy("_item").agg(F.sum("b").alias("n_blame"))
    c = closed.join(per_item, closed["order_item_id"] == per_item["_item"], "left").join(
        flagged.select("ticket_id", F.col("b").alias("self_b")), "ticket_id", "left")
    other_blames = (F.coalesce(F.col("n_blame"), F.lit(0)) - F.coalesce(F.col("self_b"), F.lit(0))) > 0
    fault = (F.when(F.col("source").isin(*C.COUNTERPARTY_SOURCES), F.col("source"))
             .when(F.col("source").isNull(), "Empty")
             .when(other_blames, "TPP")
             .otherwise("Own fault"))
    return c.select("ticket_id", fault.alias("fault"))


def owner_team_at_creation(tickets: DataFrame, agent_teams: DataFrame) -> DataFrame:
    t = tickets.select(F.col("id").alias("ticket_id"), "owner_id", "created_dt")
    out = asof_dim_join(t, "ticket_id", "owner_id", "created_dt", agent_teams, "agent_id", "team_start_at",
                        ["team_name", "system_name", "team_start_at"], tie="team_name")
    return out.select("ticket_id", "owner_id", "team_name", "system_name", "team_start_at")


def transit_payment(closed: DataFrame, payments: DataFrame, bookings: DataFrame, cfg: Config = DEFAULT,
                    current: DataFrame | None = None) -> DataFrame:
    """Smallest payout id whose raw amount equals a refund of the ticket and is at most the item's sell price.

    ``current`` may pass the already computed current payments of the tickets.
    """
    if current is None:
        current = current_payments_of(payments, closed)
    cp = cash_payments(current, cfg, active_only=True)
    refunds = cp.filter((F.col("compensation_type") == "Money received") & F.col("received_sum").isNotNull()).select(
        "ticket_id", F.col("received_sum").alias("_amount")).distinct()
    payouts = cp.filter(F.col("compensation_type") == "Money paid").select(
        "ticket_id", "payment_id", F.col("paid_sum").alias("_amount"))
    sell = closed.join(bookings.select(F.col("item_id").alias("order_item_id"), "amount_sell"), "order_item_id")
    p = payouts.join(refunds, ["ticket_id", "_amount"], "left_semi").join(
        sell.select("ticket_id", "amount_sell"), "ticket_id").filter(F.col("_amount") <= F.col("amount_sell"))
    return p.groupBy("ticket_id").agg(F.min("payment_id").alias("transit_payment_id"))


def item_rub_rate(items: DataFrame, fx: DataFrame) -> DataFrame:
    """Adds ``rub_rate``: the item currency's RUB rate on the item's creation day (1 for RUB)."""
    return join_pair_rate(items, fx, F.col("currency_code"), F.to_date("created_at"), "RUB", "rub_rate",
                          one_for_same=True)


def ticket_amounts_rub(closed: DataFrame, bookings: DataFrame, amendments: DataFrame, providers: DataFrame,
                       fx: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    b = item_rub_rate(classified_bookings(bookings, providers, cfg), fx)
    t = closed.select("ticket_id", "order_item_id").join(b, F.col("order_item_id") == F.col("item_id"), "inner")
    t = t.join(current_amendment(amendments).select("ticket_id", "amount_buy", "supplier_penalty").withColumnRenamed(
        "amount_buy", "ora_amount_buy"), "ticket_id", "left")
    new_buy = F.when(F.col("segment") == "TPP", F.coalesce(F.col("ora_amount_buy"), F.col("supplier_penalty"))).otherwise(
        F.col("ora_amount_buy"))
    return t.select(
        "ticket_id",
        (F.col("original_amount_buy") * F.col("rub_rate")).cast(DEC8).alias("original_buy_rub"),
        (F.col("original_amount_sell") * F.col("rub_rate")).cast(DEC8).alias("original_sell_rub"),
        (new_buy * F.col("rub_rate")).cast(DEC8).alias("new_buy_rub"),
    )


def amendment_in_range(refund: Column, buy: Column, sell: Column, new_buy: Column, cfg: Config) -> Column:
    """Refund matches the amended buy within tolerance; SQL three-valued logic, never coalesced."""
    d = buy - new_buy
    x = refund + (buy - sell) * F.try_divide(refund, sell)
    lo_m, hi_m = F.lit(1 - cfg.margin_tolerance), F.lit(1 + cfg.margin_tolerance)
    lo_p, hi_p = F.lit(1 - cfg.plain_tolerance), F.lit(1 + cfg.plain_tolerance)
    dd = d.cast("double")
    with_margin = (x.cast("double") >= dd * lo_m) & (x.cast("double") <= dd * hi_m)
    plain = (refund.cast("double") >= dd * lo_p) & (refund.cast("double") <= dd * hi_p)
    return with_margin | plain


def credit_refund_rub(closed: DataFrame, payments: DataFrame, bookings: DataFrame, fx: DataFrame, cfg: Config) -> DataFrame:
    """RUB sum of current, active credit-line refunds per ticket, at the rates of the day its order item was created."""
    cp = cash_payments(current_payments_of(payments, closed), cfg, active_only=True)
    credit = F.lower(F.col("payment_method")).contains("credit line")
    cp = cp.filter((F.col("compensation_type") == "Money received") & (F.col("payment_type") == "Refund") & credit)
    day = closed.select("ticket_id", "order_item_id").join(
        bookings.select(F.col("item_id").alias("order_item_id"), F.to_date("created_at").alias("_order_day")), "order_item_id")
    cp = join_pair_rate(cp.join(day.select("ticket_id", "_order_day"), "ticket_id"), fx, F.col("received_currency"),
                        F.col("_order_day"), "RUB", "recv_rate", one_for_same=True)
    return cp.groupBy("ticket_id").agg(F.sum(F.col("received_sum") * F.col("recv_rate")).alias("refund_rub"))


def amendment_range_check(closed: DataFrame, payments: DataFrame, amendments: DataFrame, bookings: DataFrame,
                          providers: DataFrame, fx: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Whether each amended ticket's refund matches its amended buy price; NULL where an amount is unknown."""
    amended = current_amendment(amendments).select("ticket_id")
    c = closed.select("ticket_id", "order_item_id").join(amended, "ticket_id", "left_semi")
    c = c.join(ticket_amounts_rub(closed, bookings, amendments, providers, fx, cfg), "ticket_id", "left")
    c = c.join(credit_refund_rub(closed, payments, bookings, fx, cfg), "ticket_id", "left")
    in_range = amendment_in_range(F.coalesce(F.col("refund_rub"), F.lit(0)), F.col("original_buy_rub"), F.col("original_sell_rub"),
                                  F.col("new_buy_rub"), cfg)
    return c.select("ticket_id", in_range.alias("in_range"))


# ---------------------------------------------------------------- markers

# What the audit needs to know of a payment.
PAYMENT_COLUMNS = [
    "payment_id", "ticket_id", "modified_dt", "compensation_type", "payment_type", "payment_method", "payment_party_type",
    "paid_currency", "received_currency", "paid_sum", "received_sum", "is_active", "is_dispute", "is_business_decision",
]


def audit_context(t: Tables, cfg: Config, closed: DataFrame, current: DataFrame) -> DataFrame:
    """Closed tickets with money movement: payment summary, ticket attributes and classified booking."""
    summary = payment_summary(t.tickets, t.payment_versions, t.amendment_versions, t.fx_rates, cfg, current=current)
    b = item_rub_rate(classified_bookings(t.bookings, t.providers, cfg), t.fx_rates)
    tk = t.tickets.select(F.col("id").alias("ticket_id"), "owner_team", "type", "subtype", "cause", "cause_comment",
                          "owner_id", "created_dt")
    return (summary.join(closed, "ticket_id").join(tk, "ticket_id")
            .join(b, F.col("order_item_id") == F.col("item_id"), "inner"))


def ticket_markers(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Thirty flags and sums per audited ticket, the input of the rule chain.

    Current payments of the closed tickets are written once and shared by
    the payment summary, the transit test and the marker aggregate.
    """
    closed = closed_in_period(t.tickets, cfg.start, cfg.end)
    work_root(closed.sparkSession)
    current = current_payments_of(t.payment_versions.select("row_version_id", *PAYMENT_COLUMNS), closed).select(
        *PAYMENT_COLUMNS).checkpoint(eager=True)
    ctx = audit_context(t, cfg, closed, current)
    cp = cash_payments(current, cfg, active_only=True)
    # RUB at the order's creation-day rate, RUB itself at 1.
    cp = cp.join(ctx.select("ticket_id", F.to_date("created_at").alias("_order_day"), "segment",
                            "original_amount_sell", "amount_sell", F.col("rub_rate").alias("_item_rate")), "ticket_id")
    cp = join_pair_rate(cp, t.fx_rates, F.col("paid_currency"), F.col("_order_day"), "RUB", "paid_rate", True)
    cp = join_pair_rate(cp, t.fx_rates, F.col("received_currency"), F.col("_order_day"), "RUB", "recv_rate", True)
    transit = transit_payment(closed, t.payment_versions, t.bookings, cfg, current=current)
    cp = cp.join(transit, "ticket_id", "left")

    paid = F.col("compensation_type") == "Money paid"
    recv = F.col("compensation_type") == "Money received"
    refund = recv & (F.col("payment_type") == "Refund")
    credit = F.coalesce(F.lower(F.col("payment_method")).contains("credit line"), F.lit(False))
    more = paid & (F.col("payment_type") == "Additional payment") & credit
    paid_rub = F.col("paid_sum") * F.col("paid_rate")
    recv_rub = F.col("received_sum") * F.col("recv_rate")
    seg = F.col("segment")

    def flag(c: Column) -> Column:
        return F.coalesce(F.max(F.coalesce(c, F.lit(False)).cast("int")) == 1, F.lit(False))

    def zsum(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    not_transit = paid & (F.col("payment_id") != F.coalesce(F.col("transit_payment_id"), F.lit(-1)))
    agg = cp.groupBy("ticket_id").agg(
        flag(more).alias("need_more"),
        zsum(F.when(more, paid_rub).otherwise(0)).alias("more_rub"),
        flag(refund & (((seg == "TPP") & (recv_rub < F.col("original_amount_sell") * F.col("_item_rate")))
                       | ((seg == "EXSTRANET") & (F.col("received_sum") < F.col("original_amount_sell"))))).alias("need_less"),
        zsum(F.when(refund & credit, recv_rub).otherwise(0)).alias("less_rub"),
        flag((seg == "TPP") & refund & (F.col("received_sum") == F.col("original_amount_sell"))).alias("need_full"),
        flag((seg == "EXSTRANET") & refund & ((F.col("received_sum") == F.col("amount_sell"))
                                              | (F.col("received_sum") == F.col("original_amount_sell")))).alias("need_mail"),
        flag(refund).alias("has_refund"),
        flag(recv & F.col("received_sum").isNotNull() & credit).alias("received_credit"),
        flag(more).alias("paid_credit"),
        flag(paid & (F.col("payment_party_type") != "Client")).alias("paid_non_client"),
        flag(paid & (F.col("payment_party_type") == "Client")).alias("paid_client"),
        F.count("payment_id").alias("n_payments"),
        zsum(F.when(paid, F.col("paid_sum")).otherwise(0)).alias("paid"),
        zsum(F.when(paid, paid_rub).otherwise(0)).alias("paid_rub"),
        zsum(F.when(recv, F.col("received_sum")).otherwise(0)).alias("received"),
        zsum(F.when(recv, recv_rub).otherwise(0)).alias("received_rub"),
        F.count_if(paid).alias("_n_paid"),
        F.count_if(paid & (F.col("is_business_decision") == F.lit(True))).alias("_n_paid_bd"),
        F.count_if(not_transit).alias("_n_nt"),
        F.count_if(not_transit & (F.col("is_dispute") == F.lit(True))).alias("_n_nt_disp"),
    )
    # Payments are unique per id after the current-state pick, so plain
    # conditional counts equal the distinct counts and need no Expand.
    agg = agg.select(
        "*", ((F.col("_n_paid") > 0) & (F.col("_n_paid") == F.col("_n_paid_bd"))).alias("all_business"),
        ((F.col("_n_nt") > 0) & (F.col("_n_nt") == F.col("_n_nt_disp"))).alias("all_disputed"),
    ).drop("_n_paid", "_n_paid_bd", "_n_nt", "_n_nt_disp")

    ca = current_amendment(t.amendment_versions).select(
        "ticket_id", F.lit(True).alias("has_ora"), "has_penalty", "has_ora_buy",
        F.col("supplier_penalty").alias("penalty"), F.col("amount_buy").alias("ora_buy"),
        F.col("is_synced").alias("synced"))
    m = ctx.join(agg, "ticket_id", "left").join(ca, "ticket_id", "left")
    m = m.join(fault_party(closed, t.tickets), "ticket_id", "left")
    m = m.join(modification_flags(t.tickets), "ticket_id", "left")
    m = m.join(no_dispute_flag(closed, t.tickets, t.ticket_comments, cfg), "ticket_id", "left")
    m = m.join(reconciliation_mail_tickets(t.mail_messages, cfg), "ticket_id", "left")
    new_buy = F.when(F.col("segment") == "TPP", F.coalesce(F.col("ora_buy"), F.col("penalty"))).otherwise(
        F.col("ora_buy"))
    false_if_null = ["need_more", "need_less", "need_full", "need_mail", "has_refund", "received_credit",
                     "paid_credit", "paid_non_client", "paid_client", "all_business", "all_disputed",
                     "has_ora", "has_penalty", "has_ora_buy", "no_dispute", "has_mail", "is_modi", "log_ok"]
    zero_if_null = ["more_rub", "less_rub", "n_payments", "paid", "paid_rub", "received", "received_rub"]
    filled = {c: F.coalesce(F.col(c), F.lit(False)) for c in false_if_null}
    filled.update({c: F.coalesce(F.col(c), F.lit(0)) for c in zero_if_null})
    m = m.withColumns(filled)
    m = m.withColumns({
        "has_payment": F.col("n_payments") > 0,
        "original_buy_rub": (F.col("original_amount_buy") * F.col("rub_rate")).cast(DEC8),
        "original_sell_rub": (F.col("original_amount_sell") * F.col("rub_rate")).cast(DEC8),
        "new_buy_rub": (new_buy * F.col("rub_rate")).cast(DEC8),
        "ora_buy_rub": F.col("ora_buy") * F.col("rub_rate"),
    })
    return m.withColumn("in_range", amendment_in_range(F.col("less_rub"), F.col("original_buy_rub"),
                                                       F.col("original_sell_rub"), F.col("new_buy_rub"), cfg))


MARKER_COLUMNS = [
    "ticket_id", "segment", "booking_type", "hotel_perimeter", "status", "booking_status",
    "need_more", "paid_credit", "more_rub", "need_less", "less_rub", "need_full", "need_mail", "has_refund",
    "received_credit", "paid_non_client", "paid_client", "n_payments", "has_payment", "paid", "paid_rub",
    "received", "received_rub", "all_business", "all_disputed", "has_ora", "has_penalty", "has_ora_buy",
    "penalty", "ora_buy", "synced", "fault", "is_modi", "log_ok", "no_dispute", "has_mail", "in_range",
]


def audit_rule_check(t: Tables, cfg: Config = DEFAULT, explain: bool = False) -> DataFrame:
    m = ticket_markers(t, cfg)
    return apply_rules(m, cfg, explain).select("ticket_id", "segment", "check_code", "check_message")


def audit_extract(t: Tables, cfg: Config = DEFAULT, explain: bool = False) -> DataFrame:
    """One row per closed ticket with money movement: amounts, attributes and the first matching check.

    In explain mode every ticket carries the code of the branch that fired,
    silent branches included, and tickets neither Closed nor Terminated are
    labelled first. Without it, silent branches give a NULL check.
    """
    m = apply_rules(ticket_markers(t, cfg), cfg, explain)
    owners = t.tickets.filter(is_closed_in_period(cfg.start, cfg.end)).select(
        F.col("id").alias("ticket_id"), "owner_id", "created_dt")
    team = asof_dim_join(owners, "ticket_id", "owner_id", "created_dt", t.agent_teams, "agent_id", "team_start_at",
                         ["team_name", "system_name"], tie="team_name")
    m = m.join(team.select("ticket_id", "system_name", "team_name"), "ticket_id", "left")
    closed = closed_in_period(t.tickets, cfg.start, cfg.end)
    m = m.join(has_active_dispute(closed, t.dispute_versions), "ticket_id", "left")
    cross = F.col("supplier_code").isin(*cfg.cross_suppliers)
    out = m.select(
        F.to_date("resolve_dt").alias("resolve_date"),
        "ticket_id",
        "order_id",
        "payout",
        "refund",
        "losses",
        C.fold_brand(F.col("brand_name"), cfg).alias("brand"),
        F.col("supplier_code").alias("supplier_id"),
        C.business_unit(F.col("source"), F.col("segment"), F.col("brand_name"), cfg).alias("business_unit"),
        "category", "type", "subtype", "source", "cause", "cause_comment",
        F.col("system_name").alias("owner"),
        "team_name",
        F.coalesce(F.col("has_dispute"), F.lit(False)).alias("has_dispute"),
        F.col("legal_cell").alias("contour"),
        F.col("booking_type").alias("type_of_booking"),
        F.when(cross, F.expr("try_cast(external_id as bigint)")).alias("external_id"),
        C.ticket_link(F.col("ticket_id"), F.col("legal_cell"), cfg).alias("ticket_link"),
        "segment",
        "check_code",
        "check_message",
    )
    return out


def review_queue(extract: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Tier 1: losses >= upper, largest first; tier 2: losses <= lower, most negative first;
    tier 3: other tickets with an alert, largest loss first. Positions are global (1-based)."""
    tier = (F.when(F.col("losses") >= F.lit(cfg.review_upper), 1)
            .when(F.col("losses") <= F.lit(cfg.review_lower), 2)
            .when(F.col("check_code").isNotNull(), 3))
    q = extract.withColumn("tier", tier.cast("int")).filter(F.col("tier").isNotNull())
    key = F.when(F.col("tier") == 2, F.col("losses")).otherwise(-F.col("losses"))
    q = q.withColumn("_key", key)
    out = global_row_number(q, [F.col("tier"), F.col("_key"), F.col("ticket_id")], "queue_pos")
    return out.select("ticket_id", "losses", "tier", F.col("queue_pos").cast("int"), "segment", "check_code",
                      "check_message", "ticket_link")


# ---------------------------------------------------------------- jobs

def run_closed_tickets_in_period(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return closed_in_period(Tables(spark, root).tickets, cfg.start, cfg.end)


def run_payment_summary(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return payment_summary(t.tickets, t.payment_versions, t.amendment_versions, t.fx_rates, cfg)


def run_loss_review_queue(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return loss_review_queue(run_payment_summary(spark, root, cfg), cfg)


def run_current_payments(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    pv = Tables(spark, root).payment_versions
    return current_payments(pv).select(*pv.columns)


def run_current_amendment(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return current_amendment(Tables(spark, root).amendment_versions)


def run_transit_payment(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return transit_payment(closed_in_period(t.tickets, cfg.start, cfg.end), t.payment_versions, t.bookings, cfg)


def run_booking_classification(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return booking_classification(t.bookings, t.providers, cfg)


def run_business_unit(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return business_unit(t.tickets, t.bookings, t.providers, cfg)


def run_modification_flags(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return modification_flags(Tables(spark, root).tickets)


def run_reconciliation_mail_tickets(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return reconciliation_mail_tickets(Tables(spark, root).mail_messages, cfg)


def run_has_active_dispute(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return has_active_dispute(closed_in_period(t.tickets, cfg.start, cfg.end), t.dispute_versions)


def run_recent_distinct_comments(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return recent_distinct_comments(Tables(spark, root).ticket_comments, 3)


def run_no_dispute_flag(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return no_dispute_flag(closed_in_period(t.tickets, cfg.start, cfg.end), t.tickets, t.ticket_comments, cfg)


def run_fault_party(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return fault_party(closed_in_period(t.tickets, cfg.start, cfg.end), t.tickets)


def run_linked_tickets(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return linked_tickets(Tables(spark, root).tickets).drop("linked_outcome")


def run_owner_team_at_creation(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return owner_team_at_creation(t.tickets, t.agent_teams)


def run_amendment_range_check(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return amendment_range_check(closed_in_period(t.tickets, cfg.start, cfg.end), t.payment_versions,
                                 t.amendment_versions, t.bookings, t.providers, t.fx_rates, cfg)


def run_ticket_amounts_rub(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return ticket_amounts_rub(closed_in_period(t.tickets, cfg.start, cfg.end), t.bookings, t.amendment_versions,
                              t.providers, t.fx_rates, cfg)


def run_ticket_markers(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return ticket_markers(Tables(spark, root), cfg).select(*MARKER_COLUMNS)


def run_audit_rule_check(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return audit_rule_check(Tables(spark, root), cfg)


def run_audit_extract(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return audit_extract(Tables(spark, root), cfg)


def run_audit_extract_explain(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return audit_extract(Tables(spark, root), cfg, explain=True)


def run_audit_review_queue(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    # The extract (one row per audited ticket) is written once, so the ranking
    # plans over a scan instead of re-inlining the rule chain into its sort keys.
    work_root(spark)
    extract = audit_extract(Tables(spark, root), cfg).checkpoint(eager=True)
    return review_queue(extract, cfg)
