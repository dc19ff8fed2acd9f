"""How fast and how far counterparties return disputed money, as a check on the ledger's grace period and default rate.

Disputes that are still open say something too: until today, their money has not come back. So the shares are
worked out like survival rates, age by age, from the disputes that have reached each age.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import DEFAULT, Config
from ..functions.dates import lit_date
from ..sources.tables import Tables
from .ledger import Ledger

AGES = (14, 30, 60, 90, 180)
ENDED = ("Refunded", "Not refunded", "Cancelled")


def dispute_outcomes(states: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per dispute: its counterparty and amount at first, its age in days, and whether it ended and was refunded.

    ``states`` holds one row per dispute and day on which it changed. What happens after a dispute first ended
    doesn't count. Disputes without a positive amount and those withdrawn in the end are left out.
    """
    d = states.where(F.col("day") <= lit_date(cfg.as_of))
    g = d.groupBy("generation", "dispute_id").agg(
        F.min(F.struct("day", "party_type", "party_name", "sum_usd")).alias("first"), F.max(F.struct("day", "is_active")).alias("last"),
        F.min(F.when(F.col("status_general").isin(*ENDED), F.struct("day", "status_general"))).alias("end"))
    return g.where("last.is_active and first.sum_usd > 0 and not isnan(first.sum_usd)").select(
        F.col("first.party_type").alias("party_type"), F.trim("first.party_name").alias("party_name"), F.col("first.sum_usd").alias("usd"),
        F.datediff(F.coalesce("end.day", lit_date(cfg.as_of)), "first.day").alias("age"),
        F.col("end").isNotNull().alias("ended"), F.coalesce(F.col("end.status_general") == "Refunded", F.lit(False)).alias("refunded"))


def dispute_recovery_curve(outcomes: DataFrame, days: Sequence[int] = AGES) -> DataFrame:
    """Per counterparty and number of days: the share of disputed money returned by then, and the share settled in any way."""
    party = ["party_type", "party_name"]
    # One row per counterparty and age; the windows below never see single disputes.
    usd = lambda cond: F.sum(F.when(cond, F.col("usd")).otherwise(0.0))
    ages = outcomes.groupBy(*party, "age").agg(
        F.count("*").alias("n"), F.sum("usd").alias("usd"), usd(F.col("ended")).alias("ended"), usd(F.col("refunded")).alias("refunded"))
    w = Window.partitionBy(*party).orderBy("age")
    at_risk = F.sum("usd").over(w.rowsBetween(0, Window.unboundedFollowing))
    ages = ages.withColumns({"ended": F.col("ended") / at_risk, "refunded": F.col("refunded") / at_risk})
    still_open = F.coalesce(F.product(1 - F.col("ended")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    ages = ages.withColumn("open", still_open)
    share = lambda c, until: F.sum(F.when(F.col("age") <= until, F.col("open") * F.col(c)).otherwise(0.0))
    rows = F.array(*(F.struct(F.lit(d).alias("days"), share("refunded", d).alias("refunded_share"), share("ended", d).alias("ended_share")) for d in days))
    g = ages.groupBy(*party).agg(F.sum("n").alias("n_disputes"), rows.alias("rows"))
    return g.select(*party, "n_disputes", F.explode("rows").alias("r")).select(*party, "r.days", "n_disputes", "r.refunded_share", "r.ended_share")


def run_dispute_recovery_curve(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return dispute_recovery_curve(dispute_outcomes(Ledger(Tables(spark, root), cfg).normalised(), cfg))
