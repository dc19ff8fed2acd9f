"""Ordered inconsistency rules of the audit, one chain per supplier segment.

A rule is (code, message, condition, silent). The first rule whose condition
is true decides; a NULL condition does not fire. A silent rule stops the
chain without an alert; in explain mode it shows its own code instead.
The chain compiles to a single CASE expression evaluated inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import Config
from ..functions.classify import COUNTERPARTY_SOURCES
from ..functions.text import contains_any

Cond = Callable[[Config], Column]


@dataclass(frozen=True)
class Rule:
    code: str
    message: str
    cond: Cond
    silent: bool = False


def c(name: str) -> Column:
    return F.col(name)


def free_cancel(cfg: Config) -> Column:
    settled = ((c("paid") - c("received")) == 0) | ((c("n_payments") == 1) & c("paid_client"))
    return ((c("booking_status") == "cancelled") & (c("free_cancellation_before") > c("cancelled_at")) & ~settled)


def skip_amendment_checks(cfg: Config) -> Column:
    cross_type = contains_any(c("supplier_type"), cfg.cross_supplier_types, ignore_case=True)
    return F.lit(cfg.disable_amendment_checks) & (c("booking_type").isin("i2r", "r2i") | cross_type)


def more_mismatch(cfg: Config) -> Column:
    return (c("ora_buy_rub") - c("original_buy_rub")) != c("more_rub")


def own_fault(cfg: Config) -> Column:
    return c("fault") == "Own fault"


def terminated_paid(cfg: Config) -> Column:
    return (c("status") == "Terminated") & c("has_payment")


def buy_up_unpaid(cfg: Config) -> Column:
    return c("ora_buy").isNotNull() & (c("ora_buy") > c("original_amount_buy")) & ~c("paid_credit")


def buy_down_unrefunded(cfg: Config) -> Column:
    return c("ora_buy").isNotNull() & (c("ora_buy") < c("original_amount_buy")) & ~c("received_credit")


def unsynced(cfg: Config) -> Column:
    return c("has_ora") & (c("synced") == F.lit(False))


TPP_RULES = [
    Rule("1.1", "TPP: ticket terminated but has payments", terminated_paid),
    Rule("1.2", "TPP: modification team, log not acceptable", lambda k: c("is_modi") & ~c("log_ok")),
    Rule("1.3", "TPP: modification team, not every payout is a business decision",
         lambda k: c("is_modi") & ~c("all_business")),
    Rule("1.4", "TPP: modification team, nothing to check", lambda k: c("is_modi"), silent=True),
    Rule("1.5", "TPP: counterparty fault, payouts exceed refunds and not all went to dispute",
         lambda k: (c("paid_rub") > c("received_rub")) & c("fault").isin(*COUNTERPARTY_SOURCES)
         & ~c("no_dispute") & ~c("all_disputed")),
    Rule("1.6", "TPP: refund above the original sell price without a dispute",
         lambda k: c("received_rub") > c("original_sell_rub") * F.lit(1 + k.refund_over_pct)),
    Rule("1.7", "TPP: free cancellation but money was paid", free_cancel),
    Rule("1.8", "TPP: supplier penalty amended but no credit refund", lambda k: c("has_penalty") & ~c("received_credit")),
    Rule("1.9", "TPP: buy price raised but no credit payout", buy_up_unpaid),
    Rule("1.10", "TPP: buy price lowered but no credit refund", buy_down_unrefunded),
    Rule("1.11", "TPP: cross booking, amendment checks disabled", skip_amendment_checks, silent=True),
    Rule("1.12", "TPP: additional payment without an amendment",
         lambda k: c("need_more") & own_fault(k) & ~c("has_ora")),
    Rule("1.13", "TPP: additional payment, amendment has no buy price",
         lambda k: c("need_more") & own_fault(k) & c("ora_buy").isNull()),
    Rule("1.14", "TPP: additional payment differs from the amended buy price",
         lambda k: c("need_more") & own_fault(k) & more_mismatch(k)),
    Rule("1.15", "TPP: partial refund without an amendment", lambda k: c("need_less") & ~c("has_ora")),
    Rule("1.16", "TPP: partial refund, amendment has both buy price and penalty",
         lambda k: c("need_less") & c("has_ora_buy") & c("has_penalty")),
    Rule("1.17", "TPP: partial refund, amendment has neither buy price nor penalty",
         lambda k: c("need_less") & ~c("has_ora_buy") & ~c("has_penalty")),
    Rule("1.18", "TPP: partial refund does not match the amended buy price",
         lambda k: c("need_less") & ~c("in_range")),
    Rule("1.19", "TPP: full refund without an amendment", lambda k: c("need_full") & ~c("has_ora")),
    Rule("1.20", "TPP: full refund, amendment has no penalty", lambda k: c("need_full") & c("penalty").isNull()),
    Rule("1.21", "TPP: full refund, amendment penalty is not zero", lambda k: c("need_full") & (c("penalty") != 0)),
    Rule("1.22", "TPP: refund without an amendment", lambda k: c("has_refund") & ~c("has_ora")),
    Rule("1.23", "TPP: amendment not synced", unsynced),
    Rule("1.24", "TPP: no inconsistency", lambda k: F.lit(True), silent=True),
]

EXSTRANET_RULES = [
    Rule("2.1", "Extranet: ticket terminated but has payments", terminated_paid),
    Rule("2.2", "Extranet: free cancellation but money was paid", free_cancel),
    Rule("2.3", "Extranet: reconciliation mail missing",
         lambda k: c("need_mail") & (c("hotel_perimeter") == F.lit(k.perimeter)) & ~c("has_mail")),
    Rule("2.4", "Extranet: payout to a non-client party only, check the ticket",
         lambda k: c("paid_non_client") & ~c("need_mail") & ~c("need_more")),
    Rule("2.5", "Extranet: amendment penalty or mail but no credit refund",
         lambda k: (c("has_mail") | c("has_penalty")) & ~c("received_credit")),
    Rule("2.6", "Extranet: buy price raised but no credit payout", buy_up_unpaid),
    Rule("2.7", "Extranet: buy price lowered but no credit refund", buy_down_unrefunded),
    Rule("2.8", "Extranet: cross booking, amendment checks disabled", skip_amendment_checks, silent=True),
    Rule("2.9", "Extranet: additional payment without an amendment", lambda k: c("need_more") & ~c("has_ora")),
    Rule("2.10", "Extranet: additional payment, amendment has no buy price",
         lambda k: c("need_more") & c("ora_buy").isNull()),
    Rule("2.11", "Extranet: additional payment differs from the amended buy price",
         lambda k: c("need_more") & more_mismatch(k)),
    Rule("2.12", "Extranet: partial refund does not match the amended buy price",
         lambda k: c("need_less") & ~c("in_range")),
    Rule("2.13", "Extranet: refund without an amendment",
         lambda k: c("has_refund") & ~c("need_mail") & ~c("need_less") & ~c("has_ora")),
    Rule("2.14", "Extranet: amendment not synced", unsynced),
    Rule("2.15", "Extranet: no inconsistency", lambda k: F.lit(True), silent=True),
]

SWITCH_RULES = [Rule("3.1", "Switch: every ticket is reviewed", lambda k: F.lit(True))]

NOT_CLOSED = Rule("0.1", "Ticket is neither Closed nor Terminated",
                  lambda k: ~F.coalesce(c("status").isin("Closed", "Terminated"), F.lit(False)))

RULES = {"TPP": TPP_RULES, "EXSTRANET": EXSTRANET_RULES, "SWITCH": SWITCH_RULES}


def _chain(rules: list[Rule], cfg: Config, explain: bool, field: str) -> Column:
    expr = None
    for r in rules:
        value = r.code if field == "code" else r.message
        out = F.lit(value) if (explain or not r.silent) else F.lit(None).cast("string")
        cond = F.coalesce(r.cond(cfg), F.lit(False))
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    return expr


def rule_expression(cfg: Config, explain: bool = False, field: str = "code") -> Column:
    """The CASE over segments and their ordered rules, as one column."""
    expr = None
    if explain:
        val = NOT_CLOSED.code if field == "code" else NOT_CLOSED.message
        expr = F.when(F.coalesce(NOT_CLOSED.cond(cfg), F.lit(False)), F.lit(val))
    for seg, rules in RULES.items():
        branch = _chain(rules, cfg, explain, field)
        cond = F.col("segment") == seg
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr


def messages() -> Column:
    """Literal map from every check code to its message."""
    pairs = [NOT_CLOSED] + [r for rules in RULES.values() for r in rules]
    return F.create_map(*[x for r in pairs for x in (F.lit(r.code), F.lit(r.message))])


def holding_codes(cfg: Config) -> Column:
    """Codes of all alerts of the ticket's segment whose own condition holds, in rule order, whichever fires first."""
    each = [F.when((F.col("segment") == seg) & F.coalesce(r.cond(cfg), F.lit(False)), F.lit(r.code))
            for seg, rules in RULES.items() for r in rules if not r.silent]
    return F.array_compact(F.array(*each))


def apply_rules(markers: DataFrame, cfg: Config, explain: bool = False) -> DataFrame:
    """Adds check_code (one CASE over segments and rules) and check_message (looked up by code)."""
    out = markers.withColumn("check_code", rule_expression(cfg, explain, "code"))
    return out.withColumn("check_message", F.element_at(messages(), F.col("check_code")))


def all_codes(explain: bool = True) -> list[str]:
    codes = [r.code for rules in RULES.values() for r in rules if explain or not r.silent]
    return ([NOT_CLOSED.code] if explain else []) + codes
