"""Ticket and booking attributes used by the reports: channel, responsible party, attribution, scope."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Config
from ..functions import classify as C
from ..functions.dates import lit_date
from ..operators.joins import bounded_broadcast
from ..sources.tables import Tables


def brand_channel(bookings: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    ch = C.sales_channel(F.col("booking_source"))
    return bookings.select("item_id", ch.alias("channel"),
                           C.brand_label(F.col("brand_name"), ch, cfg.brand_labels).alias("brand_label"))


def responsible_party(tickets: DataFrame, bookings: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    j = tickets.join(bookings, tickets["order_item_id"] == bookings["item_id"], "inner")
    return j.select(F.col("id").alias("ticket_id"),
                    C.responsible_party(F.col("source"), F.col("supplier_code"), F.col("level_2"), F.col("level_3"),
                                        cfg).alias("responsible_party"))


def with_complaint_source(df: DataFrame, rules: DataFrame, name: str, cfg: Config = DEFAULT) -> DataFrame:
    """Adds the re-attributed source of each Complaint as column ``name``; other tickets keep their source.

    ``rules`` is a decision table: type and cause must match, a NULL subtype or source stands for any value,
    and of several matching rules the one with the smallest id decides. A complaint that no rule matches keeps
    its source. ``df`` has the ticket columns category, type, subtype, source and cause, and brand_name.

    The rules of one type and cause come as one row, so the join never multiplies tickets.
    """
    rule = F.struct("id", "subtype", "source", "party")
    grouped = rules.where("type is not null and cause is not null").groupBy(F.col("type").alias("_type"), F.col("cause").alias("_cause")).agg(
        F.sort_array(F.collect_set(rule)).alias("_rules"))
    j = df.join(bounded_broadcast(grouped), (F.col("category") == "Complaint") & (F.col("type") == F.col("_type")) & (F.col("cause") == F.col("_cause")), "left")
    stands = lambda wanted, given: wanted.isNull() | F.coalesce(wanted == given, F.lit(False))
    party = F.get(F.filter("_rules", lambda r: stands(r["subtype"], F.col("subtype")) & stands(r["source"], F.col("source"))), F.lit(0))["party"]
    customer = F.when(C.fold_brand(F.col("brand_name"), cfg).isin(*cfg.guest_brands), "Guest").otherwise("Partner")
    found = F.when(party.isNotNull(), F.concat(F.when(party == "Customer", customer).otherwise(party), F.lit(" (Complaint)")))
    return j.withColumn(name, F.coalesce(found, F.col("source"))).drop("_type", "_cause", "_rules")


def complaint_attribution(tickets: DataFrame, bookings: DataFrame, rules: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    j = tickets.filter(F.col("category") == "Complaint").join(
        bookings.select("item_id", "brand_name"), tickets["order_item_id"] == bookings["item_id"], "left")
    return with_complaint_source(j, rules, "attributed_source", cfg).select(
        F.col("id").alias("ticket_id"), "type", "subtype", "source", "cause", F.col("brand_name").alias("brand"), "attributed_source")


def ledger_scope(tickets: DataFrame, start: dt.date, end: dt.date, lookback_months: int) -> DataFrame:
    """Active warnings, incidents and complaints created from start minus the look-back to end."""
    first = F.add_months(lit_date(start), -lookback_months)
    day = F.to_date("created_dt")
    return tickets.filter(
        (F.col("is_active") == F.lit(True)) & F.col("category").isin("Warning", "Incident", "Complaint")
        & (day >= first) & (day <= lit_date(end))
    ).select(F.col("id").alias("ticket_id"), "category", "created_dt", "order_item_id")


def run_brand_channel(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return brand_channel(Tables(spark, root).bookings, cfg)


def run_responsible_party(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return responsible_party(t.tickets, t.bookings, cfg)


def run_complaint_attribution(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return complaint_attribution(t.tickets, t.bookings, t.complaint_rules, cfg)


def run_ledger_scope(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return ledger_scope(Tables(spark, root).tickets, LEDGER_START, cfg.end, cfg.lookback_months)


# The weekly ledger reports on the last half-year of the extract by default;
# its look-back reaches two years before that.
LEDGER_START = dt.date(2026, 7, 1)
