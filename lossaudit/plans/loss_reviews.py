"""Reviews of the audit's losses: what to claim from suppliers, what changed later, whose marks got lost."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Config
from ..functions.classify import COUNTERPARTY_SOURCES
from ..functions.dates import monday, month_start, parse_sheet_date
from ..functions.text import is_digits, not_blank, trim_ws
from ..session import fresh_dir
from ..sources.tables import Tables
from .audit import closed_in_period, fault_party, has_active_dispute, no_dispute_flag, payment_amounts, payment_summary
from .cohort import load_review_exports
from .economics import ALL_TIME

log = logging.getLogger(__name__)
DEC = "decimal(30,2)"


def unclaimed_tickets(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Closed tickets with a loss that a counterparty caused and nobody disputes, though nothing speaks against it.

    Supplier codes are trimmed and upper-cased; a blank or missing one is NULL.
    """
    closed = closed_in_period(t.tickets, cfg.start, cfg.end)
    losses = payment_summary(t.tickets, t.payment_versions, t.amendment_versions, t.fx_rates, cfg).filter("losses > 0")
    found = (
        losses.select("ticket_id", "losses").join(closed, "ticket_id")
        .join(fault_party(closed, t.tickets).filter(F.col("fault").isin(*COUNTERPARTY_SOURCES)), "ticket_id")
        .join(has_active_dispute(closed, t.dispute_versions).filter("has_dispute"), "ticket_id", "left_anti")
        .join(no_dispute_flag(closed, t.tickets, t.ticket_comments, cfg).filter("no_dispute"), "ticket_id", "left_anti")
    )
    code = F.nullif(F.upper(trim_ws(F.col("supplier_code"))), F.lit(""))
    items = t.bookings.select(F.col("item_id").alias("order_item_id"), code.alias("supplier"))
    return found.join(items, "order_item_id", "left").select(
        "ticket_id", "supplier", "losses", F.to_date("resolve_dt").alias("resolve_date"))


def by_supplier(unclaimed: DataFrame) -> DataFrame:
    return unclaimed.groupBy("supplier").agg(
        F.count("*").alias("n_tickets"), F.sum("losses").cast(DEC).alias("losses_usd"),
        F.max("losses").cast(DEC).alias("largest_usd"), F.min("resolve_date").alias("oldest_resolve_date"))


def loss_restatement(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per month of closing: losses as known when the month ended, as known now, and the difference.

    Both states of a payment come from one pass over its versions. A payment counts for a ticket if its
    version of that time lies on the ticket.
    """
    closed = closed_in_period(t.tickets, *ALL_TIME).select("ticket_id", month_start(F.col("resolve_dt")).alias("month"))
    versions = t.payment_versions
    on = versions.select("payment_id", "ticket_id").distinct().join(closed, "ticket_id").select(
        "payment_id", F.col("ticket_id").alias("for_ticket"), F.add_months("month", 1).alias("cutoff"))
    version = F.struct("modified_dt", "row_version_id", *[c for c in versions.columns if c not in ("payment_id", "modified_dt", "row_version_id")])
    known = F.col("version_created_at") < F.to_timestamp("cutoff")
    states = versions.join(on, "payment_id").groupBy("payment_id", "for_ticket").agg(
        F.max(F.when(known, version)).alias("first"), F.max(version).alias("final"))
    states = states.select("payment_id", "for_ticket", F.explode(F.array(
        F.struct(F.lit(True).alias("is_first"), F.col("first").alias("v")),
        F.struct(F.lit(False).alias("is_first"), F.col("final").alias("v")))).alias("s"))
    states = states.select("payment_id", "for_ticket", "s.is_first", "s.v.*").filter("ticket_id = for_ticket")
    usd = F.coalesce("payout", F.lit(0)) - F.coalesce("refund", F.lit(0))
    losses = payment_amounts(states, t.fx_rates, cfg).groupBy("ticket_id").agg(
        F.sum(F.when(F.col("is_first"), usd)).alias("first"), F.sum(F.when(~F.col("is_first"), usd)).alias("final"))
    each = closed.join(losses, "ticket_id", "left").select(
        "month", *[F.coalesce(c, F.lit(0)).cast(DEC).alias(c) for c in ("first", "final")])
    return each.groupBy("month").agg(
        F.count("*").alias("n_tickets"), F.sum("first").cast(DEC).alias("first_losses"), F.sum("final").cast(DEC).alias("final_losses"),
        F.sum(F.col("final") - F.col("first")).cast(DEC).alias("restated"), F.count_if(F.col("final") != F.col("first")).alias("n_restated"))


def unmatched_review_marks(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Logged marks whose ticket the audit of the same week doesn't hold, with the reason."""
    rows = load_review_exports(t.review_exports).filter(not_blank(F.col("log")) & is_digits(F.col("ticket_id")))
    marks = rows.select(
        monday(parse_sheet_date(F.col("state_date"))).alias("week"), trim_ws(F.col("ticket_id")).try_cast("bigint").alias("ticket_id"),
        F.struct("source_file", "row_no", "log", "com").alias("mark"),
    ).filter("week is not null").groupBy("week", "ticket_id").agg(F.min("mark").alias("mark"))
    audited = payment_summary(t.tickets, t.payment_versions, t.amendment_versions, t.fx_rates, cfg, *ALL_TIME).select("ticket_id").join(
        closed_in_period(t.tickets, *ALL_TIME).select("ticket_id", monday(F.col("resolve_dt")).alias("audit_week")), "ticket_id")
    known = t.tickets.select(F.col("id").alias("ticket_id"), F.lit(True).alias("known"))
    found = marks.join(known, "ticket_id", "left").join(audited, "ticket_id", "left")
    reason = F.when(F.col("known").isNull(), "unknown ticket").when(F.col("audit_week").isNotNull(), "other week").otherwise("not audited")
    return found.filter(~F.col("audit_week").eqNullSafe(F.col("week"))).select(
        "week", "ticket_id", "mark.source_file", "mark.log", "mark.com", reason.alias("reason"))


def run_unclaimed_supplier_losses(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Writes the list of unclaimed tickets and sums it up per supplier."""
    path = fresh_dir(spark, "unclaimed-tickets")
    tickets = unclaimed_tickets(Tables(spark, root), cfg)
    tickets.write.parquet(path)
    log.info("unclaimed tickets: %s", path)
    return by_supplier(spark.read.schema(tickets.schema).parquet(path))


def run_loss_restatement(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return loss_restatement(Tables(spark, root), cfg)


def run_unmatched_review_marks(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return unmatched_review_marks(Tables(spark, root), cfg)
