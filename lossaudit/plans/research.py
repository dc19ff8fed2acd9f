"""Research measures: two independent views of the reviewer's change, and the research impact.

The payment view sums the reviewer's last edits of each payment; the loss
view takes the reviewer's last edit run on the ticket's own loss field.
Horizons (all time, Monday + 13, Monday + 20) are carried as a key column
instead of repeating the plan per horizon.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Config
from ..functions import classify as C
from ..functions.dates import monday
from ..functions.money import join_usd_in_rub
from ..functions.text import contains_any
from ..operators.joins import restrict_to
from ..operators.versions import latest_by
from ..sources.tables import Tables
from .cohort import cohort_for
from .impact import (DEC8, amendment_savings, cohort_payment_versions, in_window, prior_foreign_version,
                     reviewer_last_versions, reviewer_recoveries, run_delta, switch_ons)

DEC = "decimal(30,2)"
HORIZONS: tuple[tuple[str, int | None], ...] = (("all", None), ("d13", 13), ("d20", 20))
FAR = (dt.date(1900, 1, 1), dt.date(2999, 12, 31))


def horizon_windows(cohort: DataFrame, horizon: int | None) -> DataFrame:
    start = monday(F.col("state_date"))
    if horizon is None:
        return cohort.select("ticket_id", "state_date", F.lit(FAR[0]).cast("date").alias("window_start"),
                             F.lit(FAR[1]).cast("date").alias("window_end"))
    return cohort.select("ticket_id", "state_date", start.alias("window_start"),
                         F.date_add(start, horizon).alias("window_end"))


def payment_delta(payment_versions: DataFrame, windows: DataFrame, cfg: Config) -> DataFrame:
    """Per ticket whose payments the reviewer edited: change of payouts, of refunds, and payouts less refunds, in RUB.

    Payouts and refunds are valued apart, so an amount that is missing on one side leaves the other whole.
    """
    pv = cohort_payment_versions(payment_versions, windows, cfg)
    last = reviewer_last_versions(pv, cfg)
    base = prior_foreign_version(pv, last, cfg)

    def value(side: str) -> Column:
        return F.coalesce(F.col(f"{side}_sum"), F.lit(0)) * F.coalesce(F.col(f"{side}_currency_rate"), F.lit(1))

    inactive = F.col("is_active") == F.lit(False)
    now = last.select("payment_id", "ticket_id", *(F.when(inactive, F.lit(0)).otherwise(value(s)).alias(f"{s}_now") for s in ("paid", "received")))
    was = base.select("payment_id", *(value(s).alias(f"{s}_was") for s in ("paid", "received")))
    moved = now.join(was, "payment_id", "left").groupBy("ticket_id").agg(*(
        F.sum(F.col(f"{s}_now") - F.coalesce(F.col(f"{s}_was"), F.lit(0))).cast(DEC8).alias(name)
        for s, name in (("paid", "payout_delta_rub"), ("received", "refund_delta_rub"))))
    return moved.withColumn("payment_delta_rub", (F.col("payout_delta_rub") - F.col("refund_delta_rub")).cast(DEC8))


def loss_field_delta(ticket_versions: DataFrame, windows: DataFrame, cfg: Config) -> DataFrame:
    """Per ticket: the reviewer's last edit run on the loss field (RUB), ending inside the window."""
    tv = restrict_to(ticket_versions, windows, "ticket_id").distinct()
    tv = tv.join(windows.select("ticket_id", "window_start", "window_end"), "ticket_id")
    tv = tv.withColumn("value", F.coalesce(F.col("losses_sum"), F.lit(0)) * F.coalesce(F.col("losses_rate"), F.lit(1)))
    d = run_delta(tv.select("ticket_id", "version_id", "modified_dt", "modified_by_id", "value", "window_start",
                            "window_end").withColumn("entity", F.col("ticket_id")), "entity", "version_id",
                  cfg.reviewer_id, F.col("window_end"), F.col("window_start"))
    return d.select("ticket_id", F.col("delta_rub").alias("loss_delta_rub"))


def payments_vs_losses(t: Tables, cohort: DataFrame, cfg: Config = DEFAULT,
                       horizons: Sequence[tuple[str, int | None]] = HORIZONS) -> DataFrame:
    """Reviewer's changes in USD at the rate of the ticket's state date, by payments and by the loss field."""
    parts = []
    for name, h in horizons:
        w = horizon_windows(cohort, h)
        pay = payment_delta(t.payment_versions, w, cfg)
        loss = loss_field_delta(t.ticket_versions, w, cfg)
        j = join_usd_in_rub(cohort.select("ticket_id", "state_date"), t.fx_rates, F.col("state_date"), "u").join(
            pay, "ticket_id", "left").join(loss, "ticket_id", "left")
        usd = {c: F.round(F.try_divide(F.col(f"{c}_rub"), F.col("u")), 2).cast(DEC)
               for c in ("payout_delta", "refund_delta", "payment_delta", "loss_delta")}
        parts.append(j.select(
            "ticket_id", F.lit(name).alias("horizon"),
            F.col("payment_delta_rub").isNotNull().alias("touched_payments"),
            F.col("loss_delta_rub").isNotNull().alias("touched_losses"),
            *(value.alias(f"{c}_usd") for c, value in usd.items()),
            F.abs(usd["payment_delta"]).cast(DEC).alias("payment_gross_usd"),
            F.abs(usd["loss_delta"]).cast(DEC).alias("loss_gross_usd")))
    return reduce(DataFrame.unionByName, parts)


def reconciliation_totals(pvl: DataFrame) -> DataFrame:
    """Per horizon: payment-based against loss-field gross, and the share made in the first week."""
    g = pvl.groupBy("horizon").agg(
        F.countDistinct("ticket_id").alias("n_tickets"),
        F.count_if("touched_payments").alias("n_touched_payments"),
        F.count_if("touched_losses").alias("n_touched_losses"),
        F.coalesce(F.sum("payment_gross_usd"), F.lit(0)).cast(DEC).alias("payment_gross_usd"),
        F.coalesce(F.sum("loss_gross_usd"), F.lit(0)).cast(DEC).alias("loss_gross_usd"))
    first = g.filter(F.col("horizon") == "d6").select(F.lit(1).alias("_k"),
                                                     F.col("payment_gross_usd").alias("_p6"),
                                                     F.col("loss_gross_usd").alias("_l6"))
    out = g.filter(F.col("horizon") != "d6").withColumn("_k", F.lit(1)).join(first, "_k", "left")
    return out.select(
        "horizon", "n_tickets", "n_touched_payments", "n_touched_losses", "payment_gross_usd", "loss_gross_usd",
        (F.col("payment_gross_usd") - F.col("loss_gross_usd")).cast(DEC).alias("difference_usd"),
        F.try_divide(F.col("_p6"), F.col("payment_gross_usd")).cast("double").alias("payment_first_week_share"),
        F.try_divide(F.col("_l6"), F.col("loss_gross_usd")).cast("double").alias("loss_first_week_share"))


def ticket_items(ticket_versions: DataFrame, ids: DataFrame) -> DataFrame:
    """Order item of each ticket from its latest version."""
    tv = restrict_to(ticket_versions, ids, "ticket_id")
    return latest_by(tv, ["ticket_id"], ["modified_dt", "version_id"], cols=["order_item_id", "losses_sum",
                                                                            "losses_rate"])


def research_impact(t: Tables, cohort: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Net and gross per research ticket at Monday + 13, with its loss and brand channel."""
    w = horizon_windows(cohort, 13)
    pay = payment_delta(t.payment_versions, w, cfg)
    rec = reviewer_recoveries(t.dispute_versions, w, cfg)
    items = ticket_items(t.ticket_versions, cohort)
    b = t.bookings.select(F.col("item_id").alias("order_item_id"), "brand_name", "booking_source")
    base = join_usd_in_rub(w.select("ticket_id", "state_date", "window_end"), t.fx_rates, F.col("state_date"), "u")
    j = base.join(pay, "ticket_id", "left").join(rec, "ticket_id", "left").join(items, "ticket_id", "left").join(
        b, "order_item_id", "left")
    u = F.col("u")
    net = F.round(F.coalesce(F.try_divide(F.col("payment_delta_rub"), u), F.lit(0))
                  + F.coalesce(F.try_divide(F.col("recovered_rub"), u), F.lit(0)), 2).cast(DEC)
    loss = F.round(F.try_divide(F.col("losses_sum") * F.coalesce(F.round("losses_rate", 2), F.lit(1)), u), 2).cast(DEC)
    ch = C.sales_channel(F.col("booking_source"))
    return j.select("ticket_id", "state_date", "window_end", loss.alias("loss_usd"), ch.alias("channel"),
                    C.brand_label(F.col("brand_name"), ch, cfg.brand_labels).alias("brand_label"),
                    net.alias("net"), F.abs(net).cast(DEC).alias("gross"))


def research_savings(t: Tables, cohort: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Research impact plus mails, dispute switch-ons and amendment savings per ticket."""
    imp = research_impact(t, cohort, cfg)
    w = horizon_windows(cohort, 13)
    m = restrict_to(t.mail_messages, w, "ticket_id").filter(
        (F.col("created_by_id") == cfg.reviewer_id)
        & F.coalesce(contains_any(F.col("subject"), cfg.reconciliation_subjects, ignore_case=True), F.lit(False))
    ).join(w.select("ticket_id", "window_start", "window_end"), "ticket_id").filter(in_window(F.to_date("created_dt")))
    mails = m.select("ticket_id", "mail_id").distinct().groupBy("ticket_id").agg(F.count(F.lit(1)).alias("n_mails"))
    pv = cohort_payment_versions(t.payment_versions, w, cfg)
    ons = switch_ons(pv).filter((F.col("modified_by_id") == cfg.reviewer_id) & in_window(F.to_date("modified_dt"))
                                & (F.col("is_active") == F.lit(True)))
    disp = ons.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("n_dispute_switches"), F.sum(
        F.coalesce(F.col("paid_sum"), F.lit(0)) * F.coalesce(F.col("paid_currency_rate"), F.lit(1))).alias("_drub"))
    sav = amendment_savings(t.amendment_versions, t.bookings, t.fx_rates, w, cfg).select(
        "ticket_id", F.lit(1).alias("n_amendments"), F.col("saving_usd").alias("amendment_usd"))
    items = ticket_items(t.ticket_versions, cohort).select("ticket_id", "order_item_id")
    price = items.join(t.bookings.select(F.col("item_id").alias("order_item_id"), "amount_sell_usd"), "order_item_id")
    j = imp.join(mails, "ticket_id", "left").join(disp, "ticket_id", "left").join(sav, "ticket_id", "left").join(
        price.select("ticket_id", "amount_sell_usd"), "ticket_id", "left")
    j = join_usd_in_rub(j, t.fx_rates, F.col("state_date"), "u")
    return j.select(
        *imp.columns,
        F.coalesce(F.col("n_mails"), F.lit(0)).alias("n_mails"),
        F.when(F.col("n_mails").isNotNull(), F.round("amount_sell_usd", 2)).cast(DEC).alias("mail_usd"),
        F.coalesce(F.col("n_dispute_switches"), F.lit(0)).alias("n_dispute_switches"),
        F.round(F.try_divide(F.col("_drub"), F.col("u")), 2).cast(DEC).alias("dispute_usd"),
        F.coalesce(F.col("n_amendments"), F.lit(0)).alias("n_amendments"), "amendment_usd")


# ---------------------------------------------------------------- jobs

def run_payments_vs_losses(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return payments_vs_losses(Tables(spark, root), cohort_for(spark, root, cfg), cfg)


def run_reconciliation_totals(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    pvl = payments_vs_losses(Tables(spark, root), cohort_for(spark, root, cfg), cfg, HORIZONS + (("d6", 6),))
    return reconciliation_totals(pvl)


def run_research_impact(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return research_impact(Tables(spark, root), cohort_for(spark, root, cfg), cfg)


def run_research_savings(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return research_savings(Tables(spark, root), cohort_for(spark, root, cfg), cfg)
