"""Watch lists: free cancellations after a payout, and alternative-contract bookings without a parent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Config
from ..functions import classify as C
from ..functions.dates import lit_date
from ..functions.money import join_usd_in_rub
from ..operators.versions import current_payments_of, top_n_per_key
from ..session import work_root
from ..sources.tables import Tables
from .audit import owner_team_at_creation, payment_amounts


def first_active_payout(payment_versions: DataFrame) -> DataFrame:
    """Earliest recording time of an active payout version per ticket."""
    return payment_versions.filter(
        (F.col("compensation_type") == "Money paid") & (F.col("is_active") == F.lit(True))
    ).groupBy("ticket_id").agg(F.min("version_created_at").alias("first_payment_dt"))


def cancelled_after_payout(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Compensated incidents and complaints whose booking was cancelled free after the first payout, one row each."""
    b = t.bookings.filter(
        (F.col("booking_status") == "cancelled") & F.col("cancellation_reason").isin("user", "partner")
        & (F.col("cancelled_at") < F.col("free_cancellation_before"))
        & (F.to_date("cancelled_at") >= lit_date(cfg.start)) & (F.to_date("cancelled_at") <= lit_date(cfg.end))
    ).select("item_id", "order_id", "supplier_code", "cancellation_reason", "cancelled_at")
    tk = t.tickets.filter(F.col("category").isin("Incident", "Complaint") & (F.col("compensation_sum") > 0)).select(
        F.col("id").alias("ticket_id"), "order_item_id", "losses_sum", "owner_id", "created_dt")
    j = tk.join(b, tk["order_item_id"] == b["item_id"], "inner").drop("item_id")
    return j.join(first_active_payout(t.payment_versions), "ticket_id", "inner").filter(
        F.col("first_payment_dt") < F.col("cancelled_at"))


def cancelled_extract(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Tickets of ``cancelled_after_payout`` for the team that recovers the money.

    One row per ticket and per order item of the same order (multi-item
    orders repeat the ticket); the loss is in whole dollars at the first
    payout's day.
    """
    j = cancelled_after_payout(t, cfg)
    j = join_usd_in_rub(j, t.fx_rates, F.to_date("first_payment_dt"))
    team = owner_team_at_creation(
        t.tickets.join(j.select(F.col("ticket_id").alias("id")), "id", "left_semi"), t.agent_teams)
    j = j.join(team.select("ticket_id", "team_name", "system_name"), "ticket_id", "left")
    same_order = t.bookings.select(F.col("item_id"), F.col("order_id").alias("_oid"), "legal_cell",
                                   F.col("supplier_code").alias("_supplier"), F.col("country_name").alias("_country"))
    j = j.join(same_order, j["order_id"] == same_order["_oid"], "inner")
    return j.select(
        "ticket_id", "item_id", "order_id",
        F.round(F.try_divide(F.col("losses_sum"), F.col("usd_in_rub")), 0).cast("decimal(30,0)").alias("losses"),
        "supplier_code", "cancellation_reason", "cancelled_at", "team_name", "system_name", "legal_cell",
        C.booking_type(F.col("legal_cell"), F.col("_supplier"), F.col("_country"), cfg).alias("booking_type"),
    )


def cancelled_follow_up(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """What has not come back yet of the money paid for bookings that were later cancelled free of charge.

    Withdrawn payments are not owed. ``next_start`` is the earliest cancellation that is still pending:
    the next run has to start there.
    """
    cases = cancelled_after_payout(t, cfg).select("ticket_id", F.to_date("cancelled_at").alias("cancelled_date"))
    current = current_payments_of(t.payment_versions, cases).filter(F.col("is_active") == F.lit(True))
    sums = payment_amounts(current, t.fx_rates, cfg).groupBy("ticket_id").agg(
        F.sum("payout").alias("payout"), F.sum("refund").alias("refund"))
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(30,2)")
    out = cases.join(sums, "ticket_id", "left").withColumns({"payout": money(F.col("payout")), "refund": money(F.col("refund"))})
    out = out.withColumn("outstanding", money(F.col("payout") - F.col("refund"))).withColumn("is_pending", F.col("outstanding") > 0)
    work_root(out.sparkSession)
    out = out.checkpoint(eager=True)
    next_start = out.filter("is_pending").agg(F.min("cancelled_date")).first()[0]
    return out.withColumn("next_start", F.lit(next_start).cast("date"))


def alternative_bookings(bookings: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Completed global bookings created in the period under alternative contracts, without a live parent."""
    no_parent = F.col("parent_item_id").isNull() | (F.col("parent_link_deleted") == F.lit(True))
    return bookings.filter(
        F.col("contract_id").isin(*cfg.alternative_contracts)
        & (F.to_date("created_at") >= lit_date(cfg.start)) & (F.to_date("created_at") <= lit_date(cfg.end))
        & (F.col("booking_status") == "completed") & (F.col("legal_cell") == "global") & no_parent)


def alternative_contract_extract(bookings: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The watch list of ``alternative_bookings``."""
    return alternative_bookings(bookings, cfg).select(
        "item_id", "order_id", F.to_date("created_at").alias("created_date"), "arrival_date", "departure_date",
        F.round("amount_sell_usd", 2).cast("decimal(18,2)").alias("amount_sell_usd"), "booking_status", "hotel_id",
        "supplier_code", "partner_oid", "contract_id",
    )


def original_bookings(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """For each alternative booking, the booking that it most likely replaces; none is a hint at fraud.

    Candidates are ordinary bookings of another order in the same country whose stay overlaps and that had an
    incident or complaint before the alternative was made. The one with the nearest dates counts, then the one
    with the newest such ticket, then the smallest id. ``n_equal`` tells how many have equally near dates.

    Bookings are first reduced to the distinct stays of a country, of which the calendar allows only so many.
    These give the smallest distance in days; bookings themselves are then looked up by the exact dates.
    """
    stay = ["country_name", "arrival_date", "departure_date"]
    alternative = alternative_bookings(t.bookings, cfg).select("item_id", "order_id", *stay, "created_at")
    trouble = t.tickets.where(F.col("category").isin("Incident", "Complaint")).select(
        F.col("order_item_id").alias("original_item_id"), F.col("id").alias("ticket_id"), F.col("created_dt").alias("reported"))
    ordinary = t.bookings.where(F.col("contract_id").isNull() | ~F.col("contract_id").isin(*cfg.alternative_contracts)).select(
        F.col("item_id").alias("original_item_id"), F.col("order_id").alias("_order"), F.col("country_name").alias("_country"),
        F.col("arrival_date").alias("_from"), F.col("departure_date").alias("_to")).join(trouble, "original_item_id")
    fits = F.expr("order_id <> _order and reported < created_at and arrival_date < _to and _from < departure_date")

    # The first report of two orders is enough to know whether any other order had one in time.
    stays = top_n_per_key(ordinary.groupBy("_country", "_from", "_to", "_order").agg(F.min("reported").alias("reported")),
                          ["_country", "_from", "_to"], [F.col("reported"), F.col("_order")], 2)
    weeks = lambda a, b: F.explode(F.sequence(*(F.floor(F.unix_date(c) / 7) for c in (a, b))))
    near = alternative.withColumn("week", weeks("arrival_date", "departure_date")).join(
        stays.withColumn("_week", weeks("_from", "_to")), F.expr("country_name = _country and week = _week") & fits)
    apart = F.abs(F.datediff("arrival_date", "_from")) + F.abs(F.datediff("departure_date", "_to"))
    nearest = near.groupBy("item_id").agg(F.min(apart).alias("day_diff"))

    # All pairs of dates at that distance.
    moved = alternative.join(nearest, "item_id").select("*", F.explode(F.expr("sequence(-day_diff, day_diff)")).alias("by"))
    rest = F.col("day_diff") - F.abs("by")
    dates = moved.select("*", F.date_add("arrival_date", F.col("by")).alias("_a"), F.explode(F.array_distinct(F.array(rest, -rest))).alias("rest"))
    found = dates.withColumn("_d", F.expr("date_add(departure_date, rest)")).join(
        ordinary, F.expr("country_name = _country and _a = _from and _d = _to") & fits)
    each = found.groupBy("item_id", "day_diff", "original_item_id").agg(F.max(F.struct("reported", "ticket_id")).alias("last"))
    best = each.groupBy("item_id", "day_diff").agg(
        F.count("*").alias("n_equal"), F.max(F.struct("last.reported", -F.col("original_item_id"), "original_item_id", "last.ticket_id")).alias("b"))
    return alternative.select("item_id").join(best, "item_id", "left").select(
        "item_id", "b.original_item_id", "b.ticket_id", "day_diff", F.coalesce("n_equal", F.lit(0)).cast("long").alias("n_equal"))


def run_original_bookings(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return original_bookings(Tables(spark, root), cfg)


def run_cancelled_extract(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return cancelled_extract(Tables(spark, root), cfg)


def run_cancelled_follow_up(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return cancelled_follow_up(Tables(spark, root), cfg)


def run_alternative_contract_extract(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return alternative_contract_extract(Tables(spark, root).bookings, cfg)
