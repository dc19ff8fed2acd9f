"""Which tickets to review next: those where earlier reviews of similar tickets corrected most money.

Similar means the same segment, alert and loss bucket. Few reviews of such tickets say little, so their average
is pulled towards that of the segment and alert, this one towards the segment's, and that one towards the average
of all reviews. Tickets are described as the reviewer finds them, without the reviewer's own corrections, because
a corrected ticket often no longer shows the alert that led to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Config
from ..operators.joins import bounded_broadcast, same_keys
from ..operators.ranking import global_row_number
from ..session import fresh_dir, work_root
from ..sources.tables import Tables
from .audit import ticket_markers
from .economics import with_buckets
from .review_results import reviewed_tickets
from .rules import apply_rules

LEVELS = (["segment"], ["segment", "check_code"], ["segment", "check_code", "lo", "hi"])


def review_priority(cases: DataFrame, reviewed: DataFrame, cfg: Config = DEFAULT, weight: int = 20) -> DataFrame:
    """Tickets not reviewed yet, by the correction expected from a review in USD, largest first.

    ``cases`` holds ticket_id, segment, check_code and loss; ``reviewed`` ticket_id, is_checked and gross, the
    money that the review moved. ``weight`` is how many reviews the wider group's average counts for. ``n_similar``
    tells how many reviews of the same segment, alert and loss bucket there were.
    """
    work_root(cases.sparkSession)
    cases = with_buckets(cases, cfg.bucket_edges).checkpoint(eager=True)
    checked = reviewed.where("is_checked = 1").select("ticket_id", F.coalesce("gross", F.lit(0)).cast("double").alias("gross"))
    # A few rows per segment, alert and loss bucket; all levels add these up.
    seen = cases.join(checked, "ticket_id").groupBy(*LEVELS[-1]).agg(F.count("*").alias("n"), F.sum("gross").alias("gross")).checkpoint(eager=True)
    total = seen.agg(F.sum("gross") / F.sum("n")).first()[0] or 0.0
    out = cases.join(checked, "ticket_id", "left_anti").withColumn("expected", F.lit(total))
    for keys in LEVELS:
        level = bounded_broadcast(seen.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("gross").alias("gross")))
        expected = (F.coalesce("g.gross", F.lit(0.0)) + weight * F.col("c.expected")) / (F.coalesce("g.n", F.lit(0)) + weight)
        out = out.alias("c").join(level.alias("g"), same_keys("c", "g", keys), "left").select(
            "c.ticket_id", *(f"c.{k}" for k in LEVELS[-1]), "c.loss", expected.alias("expected"), F.coalesce("g.n", F.lit(0)).alias("n_similar"))
    out = out.withColumn("expected_usd", F.round("expected", 2).cast("decimal(30,2)"))
    return global_row_number(out, [F.desc("expected_usd"), F.desc("loss"), F.col("ticket_id")]).select(
        "position", "ticket_id", "expected_usd", "n_similar", "segment", "check_code", "loss")


def run_review_priority(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    reviewed = reviewed_tickets(t, os.path.join(fresh_dir(spark, "review-priority"), "quarantine"), cfg)
    found = apply_rules(ticket_markers(t.before_edits_by(cfg.reviewer_id), cfg), cfg)
    return review_priority(found.select("ticket_id", "segment", "check_code", F.col("losses").alias("loss")), reviewed, cfg)
