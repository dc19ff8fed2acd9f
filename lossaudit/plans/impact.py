"""Review impact: how much money a reviewer's own edits moved, per cohort ticket.

Every measure is restricted to the cohort's tickets first (a semi join on
``ticket_id``), then evaluated per payment, dispute or mail inside the
ticket's review window. The window is a per-ticket interval, so the
interval join is an equi join on ``ticket_id`` with a residual range test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import DEFAULT, Config
from ..functions.dates import monday
from ..functions.money import join_pair_rate, join_usd_in_rub
from ..functions.text import contains_any, not_blank
from ..operators.joins import restrict_to
from ..operators.versions import latest_by
from ..session import fresh_dir
from ..sources.tables import Tables
from .audit import cash_payments
from .cohort import cohort_for

DEC = "decimal(30,2)"
DEC8 = "decimal(38,8)"


def review_window(cohort: DataFrame, weeks: int = 3) -> DataFrame:
    """Window from the Monday of ``state_date`` to Monday + 7 x (weeks + 1) - 1, both ends included."""
    start = monday(F.col("state_date"))
    return cohort.select(
        "ticket_id", "state_date", start.alias("window_start"),
        F.date_add(start, 7 * (weeks + 1) - 1).alias("window_end"),
        F.when(not_blank(F.col("log")), 1).otherwise(0).cast("int").alias("is_checked"),
    )


def in_window(day: Column) -> Column:
    return (day >= F.col("window_start")) & (day <= F.col("window_end"))


def cohort_payment_versions(payment_versions: DataFrame, windows: DataFrame, cfg: Config) -> DataFrame:
    """Distinct cash payment versions of cohort tickets, with their ticket's window."""
    pv = cash_payments(restrict_to(payment_versions, windows, "ticket_id"), cfg).distinct()
    return pv.join(windows.select("ticket_id", "window_start", "window_end"), "ticket_id")


def value(amount: str, rate: str) -> Column:
    return F.coalesce(F.col(amount), F.lit(0)) * F.coalesce(F.col(rate), F.lit(1))


def reviewer_last_versions(pv: DataFrame, cfg: Config) -> DataFrame:
    """Per payment: the reviewer's latest version dated inside the ticket's window."""
    mine = pv.filter((F.col("modified_by_id") == cfg.reviewer_id) & in_window(F.to_date("modified_dt")))
    return latest_by(mine, ["payment_id"], ["modified_dt", "row_version_id"],
                     cols=["ticket_id", "modified_dt", "row_version_id", "is_active", "is_dispute", "paid_sum",
                           "paid_currency_rate", "received_sum", "received_currency_rate"])


def prior_foreign_version(pv: DataFrame, last: DataFrame, cfg: Config) -> DataFrame:
    """Per payment: the latest version by another (known) author strictly before the reviewer's last edit."""
    others = pv.filter(F.col("modified_by_id").isNotNull() & (F.col("modified_by_id") != cfg.reviewer_id)).select(
        "payment_id", F.col("modified_dt").alias("o_dt"), F.col("row_version_id").alias("o_rv"),
        "paid_sum", "paid_currency_rate", "received_sum", "received_currency_rate", "modified_by_id")
    t = last.select("payment_id", F.col("modified_dt").alias("t_dt"))
    cand = others.join(t, "payment_id").filter(F.col("o_dt") < F.col("t_dt")).drop("t_dt")
    return latest_by(cand, ["payment_id"], ["o_dt", "o_rv"],
                     cols=["o_dt", "paid_sum", "paid_currency_rate", "received_sum", "received_currency_rate", "modified_by_id"])


def corrected_payments(payment_versions: DataFrame, windows: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per payment that the reviewer edited: what the edit moved in RUB, paid (``dp``) and received (``dr``).

    ``base_by`` and ``base_dt`` name the author and time of the entry before it; both are NULL if there was none.
    """
    pv = cohort_payment_versions(payment_versions, windows, cfg)
    last = reviewer_last_versions(pv, cfg)
    base = prior_foreign_version(pv, last, cfg)
    inactive = F.col("is_active") == F.lit(False)
    l_ = last.select("payment_id", "ticket_id",
                     F.when(inactive, F.lit(0)).otherwise(value("paid_sum", "paid_currency_rate")).alias("lp"),
                     F.when(inactive, F.lit(0)).otherwise(value("received_sum", "received_currency_rate")).alias("lr"))
    b = base.select("payment_id", value("paid_sum", "paid_currency_rate").alias("bp"),
                    value("received_sum", "received_currency_rate").alias("br"),
                    F.col("modified_by_id").alias("base_by"), F.col("o_dt").alias("base_dt"))
    j = l_.join(b, "payment_id", "left")
    return j.select("payment_id", "ticket_id", "base_by", "base_dt", (F.col("lp") - F.coalesce(F.col("bp"), F.lit(0))).alias("dp"),
                   (-(F.col("lr") - F.coalesce(F.col("br"), F.lit(0)))).alias("dr"))


def reviewer_payment_delta(payment_versions: DataFrame, windows: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    per = corrected_payments(payment_versions, windows, cfg)
    return per.groupBy("ticket_id").agg(F.sum("dp").cast(DEC8).alias("paid_delta_rub"),
                                        F.sum("dr").cast(DEC8).alias("received_delta_rub"))


def reviewer_recoveries(dispute_versions: DataFrame, windows: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    dv = restrict_to(dispute_versions.filter(F.col("generation") == 1), windows, "ticket_id").join(
        windows.select("ticket_id", "window_start", "window_end"), "ticket_id")
    mine = dv.filter((F.col("modified_by_id") == cfg.reviewer_id) & in_window(F.to_date("modified_dt")))
    last = latest_by(mine, ["dispute_id"], ["modified_dt", "version_created_at", "is_active", "amount"],
                     cols=["ticket_id", "status", "is_active", "amount", "amount_rate"])
    hit = last.filter((F.col("status") == "Refunded") & (F.col("is_active") == F.lit(True))
                      & F.col("amount").isNotNull())
    return hit.groupBy("ticket_id").agg(
        F.sum(-F.col("amount") * F.coalesce(F.col("amount_rate"), F.lit(1))).cast(DEC8).alias("recovered_rub"))


def reviewer_mails(mail_messages: DataFrame, tickets: DataFrame, bookings: DataFrame, windows: DataFrame,
                   cfg: Config = DEFAULT) -> DataFrame:
    m = restrict_to(mail_messages, windows, "ticket_id").filter(
        (F.col("created_by_id") == cfg.reviewer_id)
        & F.coalesce(contains_any(F.col("subject"), cfg.reconciliation_subjects, ignore_case=True), F.lit(False)))
    m = m.join(windows.select("ticket_id", "window_start", "window_end"), "ticket_id").filter(
        in_window(F.to_date("created_dt")))
    # Distinct (ticket, mail) pairs first: the count is then a plain count.
    per = m.select("ticket_id", "mail_id").distinct().groupBy("ticket_id").agg(F.count(F.lit(1)).alias("n"))
    price = restrict_to(tickets.withColumnRenamed("id", "ticket_id"), windows, "ticket_id").join(
        bookings.select(F.col("item_id").alias("order_item_id"), "amount_sell_usd"), "order_item_id").select(
        "ticket_id", "amount_sell_usd")
    out = windows.select("ticket_id").join(per, "ticket_id", "left").join(price, "ticket_id", "left")
    is_mail = F.col("n").isNotNull()
    return out.select("ticket_id", is_mail.cast("int").alias("is_mail"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_mails"),
                      F.when(is_mail, F.round("amount_sell_usd", 2)).cast(DEC).alias("mail_sum"))


def switch_ons(pv: DataFrame) -> DataFrame:
    """Versions where is_dispute turns true; the lag runs over every author, before any window filter."""
    w = Window.partitionBy("payment_id").orderBy("modified_dt", "row_version_id")
    prev = F.lag("is_dispute").over(w)
    return pv.withColumn("_prev", prev).filter(
        (F.col("is_dispute") == F.lit(True)) & ~F.coalesce(F.col("_prev"), F.lit(False))).drop("_prev")


def reviewer_dispute_flags(payment_versions: DataFrame, windows: DataFrame, cfg: Config = DEFAULT,
                           mode: str = "final") -> DataFrame:
    pv = cohort_payment_versions(payment_versions, windows, cfg)
    on = switch_ons(pv).filter((F.col("modified_by_id") == cfg.reviewer_id) & in_window(F.to_date("modified_dt")))
    if mode == "final":
        last = reviewer_last_versions(pv, cfg)
        last = last.join(on.select("payment_id").distinct(), "payment_id", "left_semi").filter(
            (F.col("is_dispute") == F.lit(True)) & (F.col("is_active") == F.lit(True)))
        adds = last.select("ticket_id", value("paid_sum", "paid_currency_rate").alias("v"))
    elif mode == "each":
        adds = on.filter(F.col("is_active") == F.lit(True)).select(
            "ticket_id", value("paid_sum", "paid_currency_rate").alias("v"))
    else:
        raise ValueError(mode)
    per = adds.groupBy("ticket_id").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("k"))
    out = windows.select("ticket_id").join(per, "ticket_id", "left")
    return out.select("ticket_id", F.col("k").isNotNull().cast("int").alias("is_dispute"),
                      F.col("s").cast(DEC8).alias("dispute_rub"))


DATASET_COLUMNS = ["ticket_id", "state_date", "log", "com", "is_checked", "net", "gross", "is_error", "is_mail",
                   "mail_sum", "is_dispute", "dispute_sum"]


def money_moved(t: Tables, cohort: DataFrame, windows: DataFrame, payment_versions: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The cohort with is_checked, net, gross and is_error: the USD that the reviewer's own edits moved per ticket.

    ``usd_in_rub`` is the rate of the ticket's state date, at which RUB amounts were converted.
    """
    base = cohort.join(windows.select("ticket_id", "is_checked"), "ticket_id")
    base = join_usd_in_rub(base, t.fx_rates, F.col("state_date"), "usd_in_rub")
    j = base.join(reviewer_payment_delta(payment_versions, windows, cfg), "ticket_id", "left").join(
        reviewer_recoveries(t.dispute_versions, windows, cfg), "ticket_id", "left")

    def term(c: str) -> Column:
        return F.coalesce(F.try_divide(F.col(c), F.col("usd_in_rub")), F.lit(0))

    net = F.round(term("paid_delta_rub") + term("received_delta_rub") + term("recovered_rub"), 2).cast(DEC)
    j = j.withColumn("net", net).withColumn("gross", F.abs(F.col("net")).cast(DEC))
    return j.withColumn("is_error", (F.col("gross") > 0).cast("int")).drop("paid_delta_rub", "received_delta_rub", "recovered_rub")


def review_impact(t: Tables, cohort: DataFrame, cfg: Config = DEFAULT, weeks: int | None = None) -> DataFrame:
    """The twelve-column period dataset of one cohort (one perimeter's part)."""
    weeks = weeks or cfg.weeks
    w = review_window(cohort, weeks)
    # The cohort's own payment versions: bounded by the cohort, used by two measures.
    pv = restrict_to(t.payment_versions, w, "ticket_id").checkpoint(eager=True)
    m = reviewer_mails(t.mail_messages, t.tickets, t.bookings, w, cfg)
    f = reviewer_dispute_flags(pv, w, cfg, "final")
    extra = [c for c in ("db_type",) if c in cohort.columns]
    j = money_moved(t, cohort, w, pv, cfg).join(m, "ticket_id", "left").join(f, "ticket_id", "left")
    return j.select(
        "ticket_id", "state_date", "log", "com", "is_checked", "net", "gross", "is_error",
        F.coalesce(F.col("is_mail"), F.lit(0)).cast("int").alias("is_mail"), F.col("mail_sum").cast(DEC),
        F.coalesce(F.col("is_dispute"), F.lit(0)).cast("int").alias("is_dispute"),
        F.round(F.try_divide(F.col("dispute_rub"), F.col("usd_in_rub")), 2).cast(DEC).alias("dispute_sum"),
        *extra,
    )


def amendment_savings(amendments: DataFrame, bookings: DataFrame, fx: DataFrame, windows: DataFrame,
                      cfg: Config = DEFAULT) -> DataFrame:
    a = restrict_to(amendments, windows, "ticket_id").filter(
        (F.col("created_by_id") == cfg.reviewer_id) & ~F.coalesce(F.col("is_row_deleted"), F.lit(False)))
    a = a.join(windows.select("ticket_id", "window_start", "window_end"), "ticket_id").filter(
        in_window(F.to_date("created_dt")))
    last = latest_by(a, ["ticket_id"], ["created_dt", "amendment_id"],
                     cols=["amendment_id", "order_item_id", "created_dt", "amount_buy", "supplier_penalty"])
    b = bookings.select(F.col("item_id"), F.col("amount_buy").alias("cur_buy"), "original_amount_buy",
                        "currency_code")
    j = last.join(b, last["order_item_id"] == b["item_id"], "left")
    pen, new_buy = F.col("supplier_penalty"), F.col("amount_buy")
    saving = (F.when(pen == 0, F.col("cur_buy"))
              .when(pen.isNotNull(), F.col("original_amount_buy") - pen)
              .when(new_buy.isNotNull() & (new_buy != 0), F.col("original_amount_buy") - new_buy)
              .otherwise(F.lit(0)))
    j = join_pair_rate(j.withColumn("saving", saving), fx, F.col("currency_code"), F.to_date("created_dt"), "USD",
                       "usd_rate")
    return j.select("ticket_id", "amendment_id",
                    F.round(F.col("saving") * F.col("usd_rate"), 2).cast(DEC).alias("saving_usd"))


def edit_values(pv: DataFrame) -> DataFrame:
    return pv.withColumn("value", value("paid_sum", "paid_currency_rate")
                         - value("received_sum", "received_currency_rate"))


def run_delta(versions: DataFrame, key: str, tie: str, reviewer_id: int, window_end: Column | None,
              window_start: Column | None = None) -> DataFrame:
    """Value at the end of the reviewer's last edit run minus the last known foreign value before the run.

    ``versions`` has (key, ticket_id, modified_dt, tie, modified_by_id, value).
    Gaps and islands over each entity's own versions: a running sum of run
    starts numbers the reviewer's runs; everything else is a per-entity
    aggregate, so no window spans more than one entity. The last run is the
    one holding the reviewer's last version dated on or before
    ``window_end`` (a column, or None for no bound); the baseline may
    precede any window.
    """
    is_rev = F.coalesce(F.col("modified_by_id") == reviewer_id, F.lit(False))
    w = Window.partitionBy(key).orderBy("modified_dt", tie)
    v = versions.withColumn("is_rev", is_rev).withColumn("_prev", F.lag("is_rev").over(w))
    v = v.withColumn("_start", F.col("is_rev") & ~F.coalesce(F.col("_prev"), F.lit(False)))
    v = v.withColumn("run_no", F.sum(F.col("_start").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    order = F.struct(F.col("modified_dt"), F.col(tie))
    mine = v.filter("is_rev")
    if window_end is not None:
        mine = mine.filter(F.to_date("modified_dt") <= window_end)
    if window_start is not None:
        mine = mine.filter(F.to_date("modified_dt") >= window_start)
    end = mine.groupBy(key).agg(F.max(F.struct(order.alias("o"), "run_no", "value", "ticket_id")).alias("e"))
    end = end.select(key, F.col("e.run_no").alias("run_no"), F.col("e.value").alias("end_value"),
                     F.col("e.ticket_id").alias("ticket_id"))
    starts = v.filter("is_rev").groupBy(key, "run_no").agg(F.min(order).alias("run_start"))
    end = end.join(starts, [key, "run_no"])
    foreign = v.filter(F.col("modified_by_id").isNotNull() & ~F.col("is_rev")).select(key, order.alias("o"), "value")
    base = foreign.join(end.select(key, "run_start"), key).filter(F.col("o") < F.col("run_start"))
    base = base.groupBy(key).agg(F.max(F.struct("o", "value")).alias("b")).select(
        key, F.col("b.value").alias("base_value"))
    out = end.join(base, key, "left")
    return out.select(key, "ticket_id",
                      (F.col("end_value") - F.coalesce(F.col("base_value"), F.lit(0))).cast(DEC8).alias("delta_rub"))


def last_edit_run_delta(payment_versions: DataFrame, windows: DataFrame, cfg: Config = DEFAULT,
                        horizon_days: int | None = None) -> DataFrame:
    """Per payment: the change made by the reviewer's last run of consecutive edits."""
    pv = edit_values(cash_payments(restrict_to(payment_versions, windows, "ticket_id"), cfg).distinct())
    pv = pv.join(windows.select("ticket_id", "window_start"), "ticket_id")
    end = None if horizon_days is None else F.date_add(F.col("window_start"), horizon_days)
    return run_delta(pv, "payment_id", "row_version_id", cfg.reviewer_id, end)


# ---------------------------------------------------------------- jobs

def cohort_windows(spark: SparkSession, root: str, cfg: Config) -> DataFrame:
    return review_window(cohort_for(spark, root, cfg), cfg.weeks)


def run_review_window(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return cohort_windows(spark, root, cfg)


def run_reviewer_payment_delta(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return reviewer_payment_delta(Tables(spark, root).payment_versions, cohort_windows(spark, root, cfg), cfg)


def run_reviewer_recoveries(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return reviewer_recoveries(Tables(spark, root).dispute_versions, cohort_windows(spark, root, cfg), cfg)


def run_reviewer_mails(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return reviewer_mails(t.mail_messages, t.tickets, t.bookings, cohort_windows(spark, root, cfg), cfg)


def run_reviewer_dispute_flags(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return reviewer_dispute_flags(Tables(spark, root).payment_versions, cohort_windows(spark, root, cfg), cfg)


def run_amendment_savings(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return amendment_savings(t.amendment_versions, t.bookings, t.fx_rates, cohort_windows(spark, root, cfg), cfg)


def run_last_edit_run_delta(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return last_edit_run_delta(Tables(spark, root).payment_versions, cohort_windows(spark, root, cfg), cfg)


def write_dataset(df: DataFrame, path: str) -> DataFrame:
    """Writes a period dataset part (columns in contract order) and returns it read back."""
    df.select(*DATASET_COLUMNS).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_review_impact(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    part = review_impact(t, cohort_for(spark, root, cfg, cfg.perimeter), cfg)
    return write_dataset(part, fresh_dir(spark, f"impact-{cfg.period}-{cfg.perimeter}-w{cfg.weeks}"))
