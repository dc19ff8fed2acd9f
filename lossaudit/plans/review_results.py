"""What the review found, over all periods and both perimeters: its weekly course, which alerts led to corrections, and whose.

All reports start from the same rows: the usable sheet rows, one per ticket, with the money that the
reviewer's own edits moved. A sheet row that cannot be used is set aside with its problems and blocks no
other row.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Config
from ..functions.dates import monday
from ..functions.text import trim_ws
from ..operators.joins import asof_dim_join, restrict_to
from ..session import fresh_dir, work_root
from ..sources.tables import Tables
from .audit import ticket_markers
from .cohort import PROBLEMS, build_cohort, load_review_exports, problem_flags
from .impact import corrected_payments, money_moved, review_window
from .rules import RULES, apply_rules, holding_codes

log = logging.getLogger(__name__)
DEC = "decimal(30,2)"


def split_sheet_rows(rows: DataFrame, cfg: Config = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """(usable rows, unusable rows with the array ``problems``)."""
    found = F.array_compact(F.array(*(F.when(flag, F.lit(name)) for name, flag in zip(PROBLEMS, problem_flags(rows, cfg), strict=True))))
    each = rows.withColumn("problems", found)
    return each.where(F.size("problems") == 0).drop("problems"), each.where(F.size("problems") > 0)


def whole_cohort(t: Tables, quarantine: str, cfg: Config = DEFAULT) -> DataFrame:
    """One row per ticket of all sheets, over all periods.

    Unusable sheet rows are written to ``quarantine``. Of a ticket's other rows, one with a filled log comes
    first, then the earliest date, then the first in input order.
    """
    spark = t.review_exports.sparkSession
    work_root(spark)
    usable, unusable = split_sheet_rows(load_review_exports(t.review_exports), cfg)
    unusable.write.parquet(quarantine)
    n = spark.read.schema(unusable.schema).parquet(quarantine).count()
    if n:
        log.warning("%d sheet rows are unusable; they are listed in %s", n, quarantine)
    # One row per reviewed ticket; every measure scans this small table.
    return build_cohort(usable, cfg).checkpoint(eager=True)


def reviewed_tickets(t: Tables, quarantine: str, cfg: Config = DEFAULT) -> DataFrame:
    """The tickets of ``whole_cohort`` with state_date, db_type, is_checked, net, gross, is_error."""
    cohort = whole_cohort(t, quarantine, cfg)
    windows = review_window(cohort, cfg.weeks)
    versions = restrict_to(t.payment_versions, windows, "ticket_id").checkpoint(eager=True)
    return money_moved(t, cohort, windows, versions, cfg).select(
        "ticket_id", "state_date", "db_type", "is_checked", "net", "gross", "is_error")


def review_trend(reviewed: DataFrame) -> DataFrame:
    """Per week and perimeter: tickets offered, reviewed and corrected, the money moved and the review value index."""
    g = reviewed.groupBy(monday(F.col("state_date")).alias("week"), "db_type").agg(
        F.count("*").alias("n"), F.sum("is_checked").alias("n_checked"), F.sum("is_error").alias("n_errors"),
        F.sum("gross").cast(DEC).alias("gross_sum"), F.sum("net").cast(DEC).alias("net_sum"))
    return g.withColumn("rvi", (F.col("gross_sum") / F.col("n")).cast("double"))


def alert_yield(markers: DataFrame, reviewed: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per alert of the audit, how often it led to a correction; and what no alert caught.

    Every alert's condition is tested on every audited ticket of its segment, not only up to the first that
    fires. So an alert that others always forestall shows as ``n_flagged`` without ``n_shown``, and one that
    only repeats others as ``n_alone`` 0. An alert that never holds has a row of zeros. The row with a NULL
    code counts the tickets without any alert: their corrections are what the rules miss.

    - n_flagged, n_shown, n_alone: tickets on which the condition holds, is the one reported, is the only one
    - n_reviewed, n_corrected: flagged tickets that the reviewer checked, and changed
    - hit_rate: n_corrected / n_reviewed; gross_sum, net_sum: USD moved on the flagged tickets
    """
    m = apply_rules(markers, cfg).select("ticket_id", "check_code", holding_codes(cfg).alias("codes"))
    checked = reviewed.where("is_checked = 1").select("ticket_id", "is_error", "gross", "net")
    each = m.join(checked, "ticket_id", "left").select("*", F.explode_outer("codes").alias("code"))
    g = each.groupBy("code").agg(
        F.count("*").alias("n_flagged"), F.count_if(F.col("code") == F.col("check_code")).alias("n_shown"),
        F.count_if(F.size("codes") == 1).alias("n_alone"), F.count("is_error").alias("n_reviewed"),
        F.coalesce(F.sum("is_error"), F.lit(0)).alias("n_corrected"),
        F.sum("gross").alias("gross_sum"), F.sum("net").alias("net_sum"))
    rules = [(seg, r.code, r.message) for seg, rules in RULES.items() for r in rules if not r.silent]
    every = markers.sparkSession.createDataFrame([*rules, (None, None, "No alert")], "segment string, code string, message string")
    counts = ("n_flagged", "n_shown", "n_alone", "n_reviewed", "n_corrected")
    return F.broadcast(every).join(g.withColumnRenamed("code", "_code"), F.col("code").eqNullSafe(F.col("_code")), "left").select(
        "segment", "code", "message", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.try_divide("n_corrected", "n_reviewed").alias("hit_rate"),
        *(F.coalesce(c, F.lit(0)).cast(DEC).alias(c) for c in ("gross_sum", "net_sum")))


def correction_sources(t: Tables, cohort: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Whose payment entries the reviewer had to correct: payments, tickets and roubles per team.

    The team is the one that the author of the corrected entry was in when it was made. ``kind`` is 'missing'
    where the reviewer entered a payment that nobody had entered before; it has no team. Edits that moved no
    money don't count.
    """
    moved = corrected_payments(t.payment_versions, review_window(cohort, cfg.weeks), cfg).withColumn("change", F.col("dp") + F.col("dr"))
    moved = asof_dim_join(moved.where("change <> 0"), "payment_id", "base_by", "base_dt", t.agent_teams, "agent_id", "team_start_at",
                          ["team_name"], tie="team_name")
    kind = F.when(F.col("base_dt").isNull(), "missing").otherwise("changed")
    each = moved.select(kind.alias("kind"), F.lower(trim_ws(F.col("team_name"))).alias("team"), "ticket_id", "change")
    # Per ticket first, so that counting a large team's tickets needs no set of them in one task.
    tickets = each.groupBy("kind", "team", "ticket_id").agg(F.count("*").alias("n"), F.sum("change").alias("net"), F.sum(F.abs("change")).alias("gross"))
    return tickets.groupBy("kind", "team").agg(
        F.sum("n").alias("n_payments"), F.count("*").alias("n_tickets"),
        F.sum("net").cast("decimal(38,8)").alias("net_rub"), F.sum("gross").cast("decimal(38,8)").alias("gross_rub"))


# ---------------------------------------------------------------- jobs

def run_review_trend(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return review_trend(reviewed_tickets(Tables(spark, root), os.path.join(fresh_dir(spark, "review-trend"), "quarantine"), cfg))


def run_alert_yield(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    reviewed = reviewed_tickets(t, os.path.join(fresh_dir(spark, "alert-yield"), "quarantine"), cfg)
    return alert_yield(ticket_markers(t, cfg), reviewed, cfg)


def run_correction_sources(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return correction_sources(t, whole_cohort(t, os.path.join(fresh_dir(spark, "correction-sources"), "quarantine"), cfg), cfg)
