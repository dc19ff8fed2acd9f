"""Daily loss ledger rebuilt from version histories.

Disputes and tickets each become a sequence of daily states with half-open
validity intervals ``[day, next_day)``. Intervals are expanded to calendar
days with ``explode(sequence(lo, hi))`` on clipped, non-empty ranges: a
generator per row rather than a range join, so no nested loop is planned.
Ticket and dispute states meet as intervals, by ticket; their common days are
expanded last, so no table of days is ever shuffled.

All per-entity windows are partitioned by the entity (ticket or dispute),
whose history is short; no window spans the whole table.
"""

from __future__ import annotations

import copy
import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import DEFAULT, LATE_CLOSED, RESEARCH, WEEKLY, ZERO_LOSS, Config, LedgerProfile
from ..functions import classify as C
from ..functions.dates import lit_date, monday
from ..functions.money import join_usd_in_rub
from ..operators.joins import asof_dim_join, bounded_broadcast
from ..operators.versions import latest_by
from ..session import work_root
from ..sources.tables import Tables
from .attributes import LEDGER_START, ledger_scope, with_complaint_source

DEC = "decimal(30,2)"


def calendar_bounds(start: dt.date, end: dt.date, lookback_months: int) -> tuple[Column, Column]:
    return F.add_months(lit_date(start), -lookback_months), lit_date(end)


def expand_days(df: DataFrame, lo: Column, hi_exclusive: Column, cal_lo: Column, cal_hi: Column,
                name: str = "dt") -> DataFrame:
    """One row per calendar day of ``[lo, hi_exclusive)`` clipped to the calendar; empty ranges give none."""
    a = F.greatest(lo, cal_lo)
    b = F.least(F.date_sub(hi_exclusive, 1), cal_hi)
    return df.filter(a <= b).withColumn(name, F.explode(F.sequence(a, b)))


# ---------------------------------------------------------------- disputes

def normalised_disputes(dispute_versions: DataFrame, providers: DataFrame, fx: DataFrame,
                        version_time: str = "modified_dt") -> DataFrame:
    """One row per (generation, dispute_id, day): that day's last version, normalised, in USD."""
    dv = dispute_versions.withColumn("day", F.to_date(version_time))
    last = latest_by(dv, ["generation", "dispute_id", "day"], [version_time, "version_created_at", "is_active",
                                                               "amount", "status"],
                     cols=["ticket_id", "is_active", "status", "currency", "amount", "amount_rate", "refunded_by",
                           "refunded_by_name", "provider_id"])
    last = join_usd_in_rub(last, fx, F.col("day"), "usd_in_rub", how="inner")
    codes = bounded_broadcast(providers.select(F.col("id").alias("provider_id"), F.col("code").alias("_code")))
    last = last.join(codes, "provider_id", "left")
    status = F.when(F.lower(F.col("status")).contains("pending"), F.lit("Pending")).otherwise(F.col("status"))
    usd = F.when(F.col("currency") == "USD", F.col("amount").cast("double")).otherwise(
        F.col("amount").cast("double") * F.col("amount_rate").cast("double") / F.col("usd_in_rub").cast("double"))
    name = F.when(F.col("generation") == 1, F.lower(F.coalesce(F.col("refunded_by_name"), F.col("_code")))).otherwise(
        F.lower(F.col("refunded_by_name")))
    return last.select(
        "generation", "dispute_id", "day", "ticket_id", "is_active", status.alias("status_general"),
        usd.alias("sum_usd"),
        F.when(F.col("refunded_by") == "Guest", F.lit("Partner")).otherwise(F.col("refunded_by")).alias("party_type"),
        F.coalesce(name, F.lit("undefined")).alias("party_name"),
    )


def with_next_day(df: DataFrame, keys: list[str], as_of: dt.date, day: str = "day") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(day)
    return df.withColumn("next_dt", F.coalesce(F.lead(day).over(w), F.date_add(lit_date(as_of), 1)))


def dispute_daily_states(states: DataFrame, cal_lo: Column, cal_hi: Column) -> DataFrame:
    """One row per dispute and calendar day on which one of its states holds."""
    d = expand_days(states, F.col("day"), F.col("next_dt"), cal_lo, cal_hi)
    return d.select("generation", "dispute_id", "dt", "ticket_id", "is_active", "status_general", "sum_usd",
                    "party_type", "party_name", F.col("day").alias("state_day"))


def recovery_rates(states: DataFrame, cal_lo: Column, cal_hi: Column, cfg: Config = DEFAULT) -> DataFrame:
    """Daily recovered share per counterparty, kept where the sample is large and the margin small.

    ``states`` are dispute states that hold from ``day`` until before ``next_dt``. Each adds its amount on the
    first of these days and takes it away on the second; running sums then give every day's totals. So there
    are two rows per state, one per counterparty and day at the end, and none per dispute and day.
    """
    a = states.filter((F.col("is_active") == F.lit(True)) & F.col("sum_usd").isNotNull())
    # Exact sums, so that what is taken away leaves nothing behind.
    usd = F.col("sum_usd").cast("decimal(28,8)")
    amounts = [F.lit(1).cast("long").alias("n"), *(F.when(F.col("status_general") == status, usd).otherwise(0).cast("decimal(28,8)").alias(name)
                                                   for status, name in (("Refunded", "refunded"), ("Not refunded", "rejected")))]
    party, sums = ["party_type", "party_name"], ["n", "refunded", "rejected"]
    a = a.select(*party, F.greatest("day", cal_lo).alias("begins"), F.least("next_dt", F.date_add(cal_hi, 1)).alias("ends"), *amounts).where("begins < ends")
    events = a.select(*party, F.col("begins").alias("day"), *sums).unionByName(
        a.select(*party, F.col("ends").alias("day"), *((-F.col(c)).alias(c) for c in sums)))
    # At most one row per counterparty and calendar day goes through the window.
    w = Window.partitionBy(*party).orderBy("day")
    g = events.groupBy(*party, "day").agg(*(F.sum(c).alias(c) for c in sums)).select(
        *party, "day", F.lead("day").over(w).alias("until"), *(F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in sums))
    g = g.where(F.col("n") > cfg.min_disputes).select(
        F.explode(F.sequence("day", F.date_sub("until", 1))).alias("dt"), *party, "n", *(F.round(c, 2).cast(DEC).alias(c) for c in sums[1:]))
    den = F.col("refunded") + F.col("rejected")
    g = g.withColumn("rate", F.when(den == 0, F.lit(0)).otherwise(F.round(F.col("refunded") / den, 3))
                     .cast("decimal(30,3)"))
    g = g.withColumn("moe", F.lit(cfg.z) * F.sqrt(F.col("rate").cast("double") * (1 - F.col("rate").cast("double"))
                                                   / F.col("n")))
    return g.filter(F.col("moe") < cfg.max_moe).select(
        "dt", "party_type", "party_name", "n", "rate", "moe")


def with_party_rate(states: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds ``_r``, the counterparty's recovery rate on the first day of each dispute state (``state_day``)."""
    r = rates.select(F.col("dt").alias("_rdt"), F.col("party_type").alias("_pt"), F.col("party_name").alias("_pn"),
                     F.col("rate").alias("_r"))
    return states.join(r, (F.col("state_day") == F.col("_rdt")) & F.col("party_type").eqNullSafe(F.col("_pt"))
                       & F.col("party_name").eqNullSafe(F.col("_pn")), "left")


EXPOSURE = ["refunded_usd", "pending_usd", "rejected_usd", "frozen_usd", "pending_adj_usd"]


def dispute_exposure(days: DataFrame, rates: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per (ticket, day): refunded, pending, rejected, frozen USD and pending discounted by expected recovery."""
    a = with_party_rate(days.filter(F.col("is_active") == F.lit(True)), rates)
    # The discount factor is exact in decimals, then applied to the double amount.
    keep = (F.lit(1) - F.coalesce(F.col("_r"), F.lit(cfg.default_recovery).cast("decimal(30,3)"))).cast("double")

    def ssum(status: str, value: Column | None = None) -> Column:
        v = value if value is not None else F.col("sum_usd")
        return F.round(F.coalesce(F.sum(F.when(F.col("status_general") == status, v)), F.lit(0.0)), 2).cast(DEC)

    return a.groupBy("ticket_id", "dt").agg(
        ssum("Refunded").alias("refunded_usd"), ssum("Pending").alias("pending_usd"),
        ssum("Not refunded").alias("rejected_usd"), ssum("Frozen").alias("frozen_usd"),
        ssum("Pending", F.col("sum_usd") * keep).alias("pending_adj_usd"))


def exposure_periods(states: DataFrame, rates: DataFrame, cal_lo: Column, cal_hi: Column, cfg: Config = DEFAULT) -> DataFrame:
    """The calendar of each ticket with active disputes, cut where one of their states begins or ends.

    From ``dt`` until before ``until`` the same states hold, so each day has the exposure of the first one. It is
    NULL where no state holds.
    """
    end = F.date_add(cal_hi, 1)
    a = states.filter(F.col("is_active") == F.lit(True)).withColumnRenamed("day", "state_day").withColumns({
        "begins": F.greatest("state_day", cal_lo), "ends": F.least("next_dt", end)}).where("begins < ends")
    cuts = a.select("ticket_id", F.explode(F.array(cal_lo, "begins", "ends", end)).alias("dt")).distinct()
    # At most one row per calendar day of a ticket goes through the window.
    w = Window.partitionBy("ticket_id").orderBy("dt")
    periods = cuts.withColumn("until", F.lead("dt").over(w)).where("until is not null")
    holding = periods.join(a, "ticket_id").where("begins <= dt and dt < ends")
    return periods.join(dispute_exposure(holding, rates, cfg), ["ticket_id", "dt"], "left")


# ---------------------------------------------------------------- tickets

STATE_COLS = ["compensation_sum", "losses_sum", "provider_refund_sum", "is_active", "source"]


def collapsed_ticket_states(ticket_versions: DataFrame, mode: str = "first", version_time: str = "modified_dt",
                            carried: Sequence[str] = ()) -> DataFrame:
    """First version of each distinct money state of a ticket ('first'), or of each change ('consecutive').

    ``carried`` names further columns of that version to return.
    """
    tv = ticket_versions.select("ticket_id", "version_id", F.col(version_time).alias("modified_dt"),
                                *STATE_COLS, *carried).distinct()
    if mode == "first":
        out = tv.groupBy("ticket_id", *STATE_COLS).agg(F.min(F.struct("modified_dt", "version_id", *carried)).alias("f"))
        out = out.select("ticket_id", "f.version_id", "f.modified_dt", *STATE_COLS, *(f"f.{c}" for c in carried))
    elif mode == "consecutive":
        w = Window.partitionBy("ticket_id").orderBy("modified_dt", "version_id")
        same = None
        for c in STATE_COLS:
            eq = F.col(c).eqNullSafe(F.lag(c).over(w))
            same = eq if same is None else same & eq
        first = F.lag("version_id").over(w).isNull()
        out = tv.withColumn("_keep", first | ~same).filter("_keep").drop("_keep")
        out = out.select("ticket_id", "version_id", "modified_dt", *STATE_COLS, *carried)
    else:
        raise ValueError(mode)
    return out


def ticket_daily_last_version(ticket_versions: DataFrame, fx: DataFrame, version_time: str = "modified_dt",
                              keep_inactive: bool = True) -> DataFrame:
    """Last collapsed state of each ticket per day it changed, with payout, loss and saved money in USD."""
    tv = ticket_versions if keep_inactive else ticket_versions.filter(F.col("is_active") == F.lit(True))
    carried = ["compensation_rate", "losses_rate", "provider_refund_rate", "compensation_date", "created_dt"]
    col = collapsed_ticket_states(tv, "first", version_time, carried).withColumn("day", F.to_date("modified_dt"))
    j = latest_by(col, ["ticket_id", "day"], ["modified_dt", "version_id"], cols=[*STATE_COLS, *carried])
    payout = F.coalesce(F.col("compensation_sum") * F.col("compensation_rate"), F.lit(0))
    loss = F.coalesce(F.col("losses_sum") * F.coalesce(F.round("losses_rate", 2), F.lit(1)), F.lit(0))
    saved = F.coalesce(F.col("provider_refund_sum") * F.col("provider_refund_rate"), F.lit(0))
    j = j.withColumn("_rate_day", F.coalesce(F.to_date("compensation_date"), F.to_date("created_dt")))
    j = join_usd_in_rub(j, fx, F.col("_rate_day"), "usd_in_rub", how="inner")
    u = F.col("usd_in_rub")
    return j.select(
        "ticket_id", "day",
        F.round(payout / u, 2).cast(DEC).alias("payout_usd"),
        F.round(loss / u, 2).cast(DEC).alias("losses_usd"),
        F.round(saved / u, 2).cast(DEC).alias("saved_usd"),
        "is_active", "source", F.to_date("compensation_date").alias("compensation_date"),
    )


def ticket_validity_intervals(daily: DataFrame, as_of: dt.date) -> DataFrame:
    return with_next_day(daily, ["ticket_id"], as_of)


def ticket_rate(states: DataFrame, rates: DataFrame, cfg: Config, profile: LedgerProfile) -> DataFrame:
    """Recovery rate of each state: its counterparty's rate on the state's day (largest sample wins), else default."""
    best = rates.groupBy("dt", "party_name").agg(
        F.min(F.struct(-F.col("n"), F.col("party_type").isNull(), F.col("party_type"), F.col("rate"))).alias("b")
    ).select(F.col("dt").alias("_rdt"), F.col("party_name").alias("_pn"), F.col("b.rate").alias("_r"))
    j = states.join(best, (F.col("day") == F.col("_rdt")) & (F.col("responsible_party") == F.col("_pn")), "left")
    cp = F.col("source").isin(*profile.counterparty_sources)
    r = F.when(cp, F.coalesce(F.col("_r"), F.lit(cfg.default_recovery).cast("decimal(30,3)"))).otherwise(
        F.lit(0).cast("decimal(30,3)"))
    return j.withColumn("r", r.cast("decimal(30,3)")).drop("_rdt", "_pn", "_r")


class Ledger:
    """The ledger of one profile and calendar, with its intermediate tables as attributes."""

    def __init__(self, t: Tables, cfg: Config = DEFAULT, profile: LedgerProfile = WEEKLY,
                 start: dt.date = LEDGER_START, end: dt.date | None = None):
        self.t, self.cfg, self.profile = t, cfg, profile
        self.start, self.end = start, end or cfg.end
        self.cal_lo, self.cal_hi = calendar_bounds(self.start, self.end, cfg.lookback_months)
        self.only: DataFrame | None = None
        self._written: dict[str, DataFrame] = {}

    def of_tickets(self, tickets: DataFrame) -> Ledger:
        """The same ledger for these tickets only (column ticket_id). Recovery rates still come from all disputes."""
        part = copy.copy(self)
        part.only = bounded_broadcast(tickets.select("ticket_id"))
        return part

    def chosen(self, df: DataFrame) -> DataFrame:
        return df if self.only is None else df.join(self.only, "ticket_id", "left_semi")

    def scope(self) -> DataFrame:
        return self.chosen(ledger_scope(self.t.tickets, self.start, self.end, self.cfg.lookback_months))

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table that several parts of the ledger read, written to the shared work folder on first use."""
        if name not in self._written:
            work_root(self.t.dispute_versions.sparkSession)
            self._written[name] = build().checkpoint(eager=True)
        return self._written[name]

    def normalised(self) -> DataFrame:
        return normalised_disputes(self.t.dispute_versions, self.t.providers, self.t.fx_rates,
                                   self.profile.version_time)

    def dispute_states(self) -> DataFrame:
        """Normalised dispute states, each holding from ``day`` until before ``next_dt``."""
        return self.once("dispute_states", lambda: with_next_day(self.normalised(), ["generation", "dispute_id"], self.cfg.as_of))

    def dispute_days(self) -> DataFrame:
        return dispute_daily_states(self.dispute_states(), self.cal_lo, self.cal_hi)

    def rates(self) -> DataFrame:
        return self.once("rates", lambda: recovery_rates(self.dispute_states(), self.cal_lo, self.cal_hi, self.cfg))

    def exposure_periods(self) -> DataFrame:
        return exposure_periods(self.chosen(self.dispute_states()), self.rates(), self.cal_lo, self.cal_hi, self.cfg)

    def exposure(self) -> DataFrame:
        """Exposure of every ticket on every calendar day with an active dispute."""
        p = self.exposure_periods().where("pending_usd is not null").withColumnRenamed("dt", "since")
        return expand_days(p, F.col("since"), F.col("until"), self.cal_lo, self.cal_hi).select("ticket_id", "dt", *EXPOSURE)

    def ticket_states(self) -> DataFrame:
        """Validity intervals of the scope's ticket states, with booking context and recovery rate."""
        tv = self.chosen(self.t.ticket_versions).join(self.scope().select("ticket_id"), "ticket_id", "left_semi")
        daily = ticket_daily_last_version(tv, self.t.fx_rates, self.profile.version_time,
                                          self.profile.keep_inactive_versions)
        return self.with_context(ticket_validity_intervals(daily, self.cfg.as_of))

    def with_context(self, states: DataFrame) -> DataFrame:
        """Adds the booking's fields, the responsible party, the anchor of the grace period and the recovery rate ``r``."""
        items = self.scope().select("ticket_id", "order_item_id").join(
            self.t.bookings.select(F.col("item_id").alias("order_item_id"), "supplier_code", "level_2", "level_3",
                                   "departure_date"), "order_item_id", "left")
        iv = states.join(items, "ticket_id", "left")
        iv = iv.withColumn("responsible_party", C.responsible_party(
            F.col("source"), F.col("supplier_code"), F.col("level_2"), F.col("level_3"), self.cfg))
        iv = iv.withColumn("anchor", F.greatest(F.col("compensation_date"), F.col("departure_date")))
        return ticket_rate(iv, self.rates(), self.cfg, self.profile)

    def adjusted(self, d: DataFrame) -> DataFrame:
        """Adds has_dispute, adjusted loss and the grace flag to (state, exposure) rows of days ``dt``."""
        d = d.withColumn("has_dispute", F.col("pending_usd").isNotNull())
        p = self.profile
        cp = F.col("source").isin(*p.counterparty_sources)
        past = F.coalesce(F.datediff(F.col("dt"), F.col("anchor")) > self.cfg.grace_days, F.lit(True))
        loss = F.col("losses_usd")
        no_disp = F.when(~past, loss * (1 - F.col("r"))).otherwise(loss)
        with_disp = F.when(F.col("pending_usd") > 0, F.col("payout_usd") - (
            F.col("pending_usd") - F.col("pending_adj_usd") + F.col("saved_usd") + F.col("refunded_usd"))).otherwise(loss)
        adj = F.when(cp & (loss > 0), F.when(F.col("has_dispute"), with_disp).otherwise(no_disp)).otherwise(loss)
        return d.withColumn("adjusted_usd", F.round(adj, 2).cast(DEC)).withColumn(
            "past_grace", F.datediff(F.col("dt"), F.col("anchor")) > self.cfg.grace_days)

    def adjusted_days(self) -> DataFrame:
        """Dense form: one row per scope ticket and calendar day, with exposure and adjusted loss."""
        st, e = self.ticket_states().alias("s"), self.exposure_periods().withColumnRenamed("dt", "since").alias("e")
        both = (F.col("s.ticket_id") == F.col("e.ticket_id")) & (F.col("day") < F.col("until")) & (F.col("since") < F.col("next_dt"))
        d = st.join(e, both, "left").select("s.*", "since", "until", *EXPOSURE)
        # Each piece lies in one ticket state and one exposure period; a ticket without disputes has no period.
        d = expand_days(d, F.greatest("day", "since"), F.least("next_dt", "until"), self.cal_lo, self.cal_hi)
        return self.adjusted(d.drop("since", "until"))

    def change_days(self) -> DataFrame:
        """Sparse form: the same rows, on the days where some input of the state can change.

        Those days are the starts of ticket states, the days dispute states
        begin or end, and the day a state passes its grace period, clipped to
        the calendar. The first day of every distinct state is among them, so
        compressing these rows gives the same result as the dense form with
        a few rows per ticket instead of one per calendar day.
        """
        st = self.ticket_states()
        lo, hi = self.cal_lo, self.cal_hi
        starts = st.select("ticket_id", F.greatest(F.col("day"), lo).alias("dt"))
        grace = st.select("ticket_id", F.date_add(F.col("anchor"), self.cfg.grace_days + 1).alias("dt"))
        norm = self.chosen(self.dispute_states())
        disp = norm.select("ticket_id", F.greatest(F.col("day"), lo).alias("dt")).unionByName(
            norm.select("ticket_id", F.col("next_dt").alias("dt")))
        cand = starts.unionByName(grace).unionByName(disp).filter(
            F.col("dt").isNotNull() & (F.col("dt") >= lo) & (F.col("dt") <= hi)).distinct()
        # State of each candidate day: the ticket interval containing it (per-ticket fan-out only).
        s = cand.join(st, "ticket_id").filter((F.col("day") <= F.col("dt")) & (F.col("dt") < F.col("next_dt")))
        # Exposure on each candidate day from the dispute states holding on it.
        active = cand.join(norm.select("ticket_id", "generation", "dispute_id", F.col("day").alias("state_day"),
                                       F.col("next_dt").alias("state_next"), "is_active", "status_general",
                                       "sum_usd", "party_type", "party_name"), "ticket_id").filter(
            (F.col("state_day") <= F.col("dt")) & (F.col("dt") < F.col("state_next")))
        expo = dispute_exposure(active, self.rates(), self.cfg)
        return self.adjusted(s.join(expo, ["ticket_id", "dt"], "left"))

    def compressed(self, sparse: bool = True) -> DataFrame:
        """Days where the ledger state changes: the first day of each distinct state of a ticket."""
        d = self.change_days() if sparse else self.adjusted_days()
        state = ["compensation_date", "payout_usd", "losses_usd", "saved_usd", "source", "responsible_party",
                 "anchor", "refunded_usd", "pending_usd", "rejected_usd", "frozen_usd"]
        if self.profile.grace_starts_new_state:
            state.append("past_grace")
        keep = ["dt", "adjusted_usd", "pending_adj_usd", "has_dispute", "r", "is_active"]
        if not sparse:
            # Equal days shrink to their first one in a hash table, before rows are sorted or shuffled.
            d = d.groupBy("ticket_id", *state, *keep[1:]).agg(F.min("dt").alias("dt"))
        g = d.groupBy("ticket_id", *state).agg(F.min(F.struct(*keep)).alias("f"))
        return g.select("ticket_id", *[F.col(f"f.{c}").alias(c) for c in keep], *state)

    def changes(self) -> DataFrame:
        """Numbered changes of loss, adjusted loss, pending and frozen exposure (and payout if counted)."""
        c = self.compressed()
        w = Window.partitionBy("ticket_id").orderBy("dt")
        frozen = F.coalesce(F.col("frozen_usd"), F.lit(0))
        pend = F.coalesce(F.col("pending_adj_usd"), F.lit(0))
        c = c.withColumn("with_frozen_usd", (F.col("adjusted_usd") - frozen).cast(DEC))

        def delta(col: str) -> Column:
            change = F.col(col) - F.lag(col, 1, 0).over(w)
            return (F.round(change, 0) if self.profile.whole_dollars else change).cast(DEC)

        c = (c.withColumn("loss_delta", delta("losses_usd")).withColumn("adjusted_delta", delta("adjusted_usd"))
             .withColumn("pending_adj_usd", pend.cast(DEC)).withColumn("pending_adj_delta", delta("pending_adj_usd"))
             .withColumn("with_frozen_delta", delta("with_frozen_usd")).withColumn("payout_delta", delta("payout_usd")))
        changed = (F.col("loss_delta") != 0) | (F.col("adjusted_delta") != 0) | (F.col("with_frozen_delta") != 0)
        if self.profile.pending_counts_as_change:
            changed = changed | (F.col("pending_adj_delta") != 0)
        if self.profile.payout_counts_as_change:
            changed = changed | (F.col("payout_delta") != 0)
        c = c.withColumn("first_compensation_date", F.min("compensation_date").over(Window.partitionBy("ticket_id")))
        c = c.filter(changed)
        c = c.withColumn("change_no", F.row_number().over(w).cast("int"))
        return c.select("ticket_id", "change_no", "dt", "losses_usd", "loss_delta", "adjusted_usd", "adjusted_delta",
                        "pending_adj_usd", "pending_adj_delta", "with_frozen_usd", "with_frozen_delta", "payout_usd",
                        "payout_delta", "frozen_usd", "first_compensation_date", "has_dispute", "source",
                        "responsible_party")


def weekly_rollup(changes: DataFrame) -> DataFrame:
    """Per ticket and week: last state, summed deltas and the smallest change number.

    The week key is the Monday date, so weeks of different years stay apart.
    """
    c = changes.withColumn("week", monday(F.col("dt")))
    last = F.max(F.struct("dt", "losses_usd", "adjusted_usd", "pending_adj_usd", "with_frozen_usd", "payout_usd"))
    g = c.groupBy("ticket_id", "week").agg(
        last.alias("l"), F.min("change_no").alias("first_change_no"),
        *[F.sum(x).cast(DEC).alias(f"{x}_sum") for x in ("loss_delta", "adjusted_delta", "pending_adj_delta",
                                                         "with_frozen_delta", "payout_delta")])
    return g.select("ticket_id", "week", F.col("l.dt").alias("last_dt"),
                    *[F.col(f"l.{x}").alias(x) for x in ("losses_usd", "adjusted_usd", "pending_adj_usd",
                                                         "with_frozen_usd", "payout_usd")],
                    "first_change_no", "loss_delta_sum", "adjusted_delta_sum", "pending_adj_delta_sum",
                    "with_frozen_delta_sum", "payout_delta_sum")


def ticket_report(led: Ledger, changes: DataFrame, owner: bool = True, booking_type: bool = True) -> DataFrame:
    """Per ticket: the week of its first change, at the last state of that week, when that state falls in the period."""
    r = weekly_rollup(changes).filter(F.col("first_change_no") == 1).withColumnRenamed(
        "first_change_no", "min_weekly_change_counter").withColumn("month", F.trunc("last_dt", "month"))
    r = r.filter((F.col("last_dt") >= lit_date(led.start)) & (F.col("last_dt") <= lit_date(led.end)))
    t = led.t
    tk = t.tickets.select(F.col("id").alias("ticket_id"), "order_item_id", "category", "type", "subtype", "source",
                          "cause", "cause_comment", "owner_id", "created_dt")
    r = r.join(tk, "ticket_id", "left")
    b = t.bookings.select(F.col("item_id").alias("order_item_id"), "order_id", "brand_name", "booking_source",
                          "supplier_code", "legal_cell", "country_name", "hotel_id", "contract_id")
    r = r.join(b, "order_item_id", "left")
    if led.profile.complaint_attribution:
        r = with_complaint_source(r, t.complaint_rules, "source", led.cfg)
    if owner:
        team = asof_dim_join(r.select("ticket_id", "owner_id", "created_dt"), "ticket_id", "owner_id", "created_dt",
                             t.agent_teams, "agent_id", "team_start_at", ["team_name", "system_name"], tie="team_name")
        r = r.join(team.select("ticket_id", "team_name", "system_name"), "ticket_id", "left")
    if booking_type:
        r = r.withColumn("booking_type", C.booking_type(F.col("legal_cell"), F.col("supplier_code"),
                                                        F.col("country_name"), led.cfg))
    r = r.withColumn("business_unit", C.business_unit(F.col("source"), F.lit(None).cast("string"),
                                                      F.col("brand_name"), led.cfg, legacy=True))
    return r.drop("owner_id")


def late_closed_extract(led: Ledger, changes: DataFrame) -> DataFrame:
    """For tickets resolved in the period: their last ledger change before the period began, with their attributes."""
    t, cfg = led.t, led.cfg
    resolved = t.tickets.filter((F.to_date("resolve_dt") >= lit_date(led.start))
                                & (F.to_date("resolve_dt") <= lit_date(led.end))).select(
        F.col("id").alias("ticket_id"), "resolve_dt", "order_item_id", "category", "type", "subtype", "source", "cause",
        "cause_comment", "owner_id", "created_dt")
    before = changes.filter(F.col("dt") < lit_date(led.start)).join(resolved.select("ticket_id"), "ticket_id",
                                                                     "left_semi")
    state = ["losses_usd", "adjusted_usd", "pending_adj_usd", "with_frozen_usd", "payout_usd"]
    last = latest_by(before, ["ticket_id"], ["dt"], cols=["dt", "change_no", "has_dispute", *state])
    out = last.join(resolved, "ticket_id").join(
        t.bookings.select(F.col("item_id").alias("order_item_id"), "order_id", "brand_name", "supplier_code",
                          "legal_cell", "country_name"), "order_item_id", "inner")
    team = asof_dim_join(out.select("ticket_id", "owner_id", "created_dt"), "ticket_id", "owner_id", "created_dt",
                         t.agent_teams, "agent_id", "team_start_at", ["team_name", "system_name"], tie="team_name")
    out = out.join(team.select("ticket_id", "team_name", "system_name"), "ticket_id", "left")
    whole = [F.round(F.col(c), 0).cast("decimal(30,0)").alias(c) for c in state]
    link = C.ticket_link(F.col("ticket_id"), F.col("legal_cell"), cfg)
    return out.select(
        "ticket_id", monday(F.col("dt")).alias("week"), F.col("dt").alias("last_change_dt"), "change_no", *whole,
        F.to_date("resolve_dt").alias("resolve_date"), "category", "type", "subtype", "source", "cause", "cause_comment",
        F.col("system_name").alias("owner"), "team_name", "has_dispute", F.col("legal_cell").alias("contour"),
        C.booking_type(F.col("legal_cell"), F.col("supplier_code"), F.col("country_name"), cfg).alias("booking_type"),
        "order_id", "brand_name", "supplier_code", link.alias("ticket_link"))


# ---------------------------------------------------------------- jobs

def run_normalised_disputes(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return Ledger(Tables(spark, root), cfg).normalised()


def run_dispute_daily_states(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return Ledger(Tables(spark, root), cfg).dispute_days().drop("state_day")


def run_recovery_rates(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return Ledger(Tables(spark, root), cfg).rates()


def run_dispute_exposure(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return Ledger(Tables(spark, root), cfg).exposure()


def run_collapsed_ticket_states(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return collapsed_ticket_states(Tables(spark, root).ticket_versions, "first")


def run_ticket_daily_last_version(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return ticket_daily_last_version(t.ticket_versions, t.fx_rates)


def run_ticket_validity_intervals(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return ticket_validity_intervals(ticket_daily_last_version(t.ticket_versions, t.fx_rates), cfg.as_of).select(
        "ticket_id", "day", "next_dt")


def run_adjusted_loss(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    d = Ledger(Tables(spark, root), cfg).adjusted_days()
    return d.select("ticket_id", "dt", F.col("losses_usd").alias("loss_usd"), "adjusted_usd", "has_dispute")


def run_daily_loss_ledger(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """The ledger from one row per ticket and calendar day; ``run_sparse_loss_ledger`` must agree with it."""
    return Ledger(Tables(spark, root), cfg).compressed(sparse=False)


def run_sparse_loss_ledger(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """The loss ledger as reported: one row per new state, worked out on the days where one can begin."""
    usd = ["payout_usd", "loss_usd", "saved_usd", "adjusted_usd", "has_dispute", "refunded_usd", "pending_usd", "rejected_usd",
           "frozen_usd", "pending_adj_usd"]
    d = Ledger(Tables(spark, root), cfg).compressed(sparse=True).withColumnRenamed("losses_usd", "loss_usd")
    return d.select("ticket_id", "dt", "source", "compensation_date", *[
        c if c == "has_dispute" else F.col(c).cast(DEC).alias(c) for c in usd], "past_grace")


def run_loss_change_log(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return Ledger(Tables(spark, root), cfg).changes()


def run_weekly_rollup(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return weekly_rollup(Ledger(Tables(spark, root), cfg).changes())


def run_weekly_loss_extract(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    led = Ledger(Tables(spark, root), cfg, WEEKLY)
    return ticket_report(led, led.changes())


def run_zero_loss_extract(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    led = Ledger(Tables(spark, root), cfg, ZERO_LOSS)
    r = ticket_report(led, led.changes())
    return r.filter((F.col("losses_usd") == 0) & (F.col("payout_usd") > 0))


def run_late_closed_extract(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    led = Ledger(Tables(spark, root), cfg, LATE_CLOSED)
    return late_closed_extract(led, led.changes())


def run_research_base(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    led = Ledger(Tables(spark, root), cfg, RESEARCH)
    return ticket_report(led, led.changes(), owner=False, booking_type=False).drop("order_id", "legal_cell", "country_name")
