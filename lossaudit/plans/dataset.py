"""The period dataset: contract check, outlier limits and capping, headline figures and comparison.

Outlier limits need the measure's values in descending order with each
value's ratio to the next. Instead of a global sort (one task), values are
grouped into "octave" bins of ``floor(2 ln x / ln gap)``: a bin spans a
ratio below ``sqrt(gap)``, so a ratio of ``gap`` or more can only occur
between one bin's minimum and the next lower bin's maximum. The rules then
run over a few dozen bin rows per measure and stay exact.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..config import DEFAULT, Config
from ..session import fresh_dir
from ..sources.published import publish, read_published
from ..sources.tables import Tables
from .cohort import cohort_for, duplicate_report
from .impact import DATASET_COLUMNS, review_impact

log = logging.getLogger(__name__)

DEC = T.DecimalType(30, 2)
CONTRACT = T.StructType([
    T.StructField("ticket_id", T.LongType()), T.StructField("state_date", T.DateType()),
    T.StructField("log", T.StringType()), T.StructField("com", T.StringType()),
    T.StructField("is_checked", T.IntegerType()), T.StructField("net", DEC), T.StructField("gross", DEC),
    T.StructField("is_error", T.IntegerType()), T.StructField("is_mail", T.IntegerType()),
    T.StructField("mail_sum", DEC), T.StructField("is_dispute", T.IntegerType()),
    T.StructField("dispute_sum", DEC),
])
MEASURES = ("gross", "mail_sum", "dispute_sum")


class ContractViolation(RuntimeError):
    """The dataset's columns do not match the twelve-column contract."""


def conform_dataset(df: DataFrame) -> DataFrame:
    """Rejects missing, extra or reordered columns, then casts every value to the contract type.

    Casts run under ANSI rules, so a value that cannot be cast fails the job.
    """
    want = [f.name for f in CONTRACT.fields]
    got = df.columns
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise ContractViolation(f"columns differ: missing {missing}, extra {extra}, order {got}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CONTRACT.fields])


def measure_values(df: DataFrame) -> DataFrame:
    """(measure, ticket_id, value) for the positive values of the capped measures."""
    stacked = df.select("ticket_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast(DEC).alias("value")) for m in MEASURES])).alias("x"))
    return stacked.select(F.col("x.measure").alias("measure"), "ticket_id", F.col("x.value").alias("value")).filter(
        F.col("value") > 0)


def octave_bins(values: DataFrame, gap: float) -> DataFrame:
    """Per measure and bin (numbered 1.. from the top): count, min, max, and the ratio test to the next bin."""
    b = F.floor(F.lit(2.0) * F.log(F.col("value").cast("double")) / F.lit(math.log(gap)))
    bins = values.groupBy("measure", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    w = Window.partitionBy("measure").orderBy(F.col("bin").desc())
    bins = bins.withColumn("idx", F.row_number().over(w)).withColumn("next_hi", F.lead("hi").over(w))
    # Gap after this bin: its smallest value is at least gap x the next bin's largest (exact decimals).
    return bins.withColumn("cut", F.coalesce(F.col("lo") >= F.col("next_hi") * F.lit(gap).cast("decimal(10,4)"),
                                             F.lit(False)))


def _with_all_measures(spark: SparkSession, per_measure: DataFrame, counts: DataFrame) -> DataFrame:
    names = spark.createDataFrame([(m,) for m in MEASURES], "measure string")
    return names.join(counts, "measure", "left").join(per_measure, "measure", "left").select(
        "measure", F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
        F.coalesce(F.col("n_above"), F.lit(0)).cast("bigint").alias("n_above"), F.col("limit").cast(DEC))


def top_gap_limit(df: DataFrame, gap: float = 2.0) -> DataFrame:
    """The unbroken run of top values, each at least ``gap`` times the next, is capped at the first value after it."""
    values = measure_values(df)
    bins = octave_bins(values, gap)
    # A top-run position is a bin holding one value with a cut below it.
    single_cut = (F.col("cnt") == 1) & F.col("cut")
    first_fail = bins.groupBy("measure").agg(
        F.min(F.when(~single_cut, F.col("idx"))).alias("fail_idx"), F.count(F.lit(1)).alias("n_bins"))
    j = bins.join(first_fail, "measure")
    k = F.coalesce(F.col("fail_idx"), F.col("n_bins") + 1) - 1
    per = j.groupBy("measure").agg(
        F.first(k).alias("n_above"),
        F.max(F.when(F.col("idx") == k + 1, F.col("hi"))).alias("_lim"),
    ).select("measure", "n_above", F.when(F.col("n_above") > 0, F.col("_lim")).alias("limit"))
    counts = values.groupBy("measure").agg(F.count(F.lit(1)).alias("n_values"))
    return _with_all_measures(df.sparkSession, per, counts)


def body_gap_limit(df: DataFrame, gap: float = 2.0) -> DataFrame:
    """Values cut at every gap; the largest group (lowest on a tie) is the body; groups above it are capped."""
    values = measure_values(df)
    bins = octave_bins(values, gap)
    w = Window.partitionBy("measure").orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("grp", F.coalesce(F.sum(F.col("cut").cast("int")).over(w), F.lit(0)))
    groups = bins.groupBy("measure", "grp").agg(F.sum("cnt").alias("g_cnt"), F.max("hi").alias("g_hi"))
    body = groups.groupBy("measure").agg(F.max(F.struct("g_cnt", "grp")).alias("b")).select(
        "measure", F.col("b.grp").alias("body_grp"))
    g = groups.join(body, "measure")
    per = g.groupBy("measure").agg(
        F.coalesce(F.sum(F.when(F.col("grp") < F.col("body_grp"), F.col("g_cnt"))), F.lit(0)).alias("n_above"),
        F.max(F.when(F.col("grp") == F.col("body_grp"), F.col("g_hi"))).alias("_lim"),
    ).select("measure", "n_above", F.when(F.col("n_above") > 0, F.col("_lim")).alias("limit"))
    counts = values.groupBy("measure").agg(F.count(F.lit(1)).alias("n_values"))
    return _with_all_measures(df.sparkSession, per, counts)


def outlier_limits(df: DataFrame, method: str = "body", gap: float = 2.0) -> DataFrame:
    if method == "body":
        return body_gap_limit(df, gap)
    if method == "top":
        return top_gap_limit(df, gap)
    raise ValueError(method)


def capped(x: Column, limit: Column) -> Column:
    """sign(x) x min(|x|, limit); NULL, zero or no limit leave the value unchanged."""
    return F.when(limit.isNull() | x.isNull() | (x == 0), x).otherwise(
        F.when(F.abs(x) > limit, F.signum(x).cast(DEC) * limit).otherwise(x)).cast(DEC)


def cap_outliers(df: DataFrame, method: str = "body", gap: float = 2.0) -> DataFrame:
    """Caps net and gross at the gross limit, mail and dispute sums at their own; flags are untouched."""
    # Three scalars (one limit per measure) reach the driver and return as literals.
    lim = {r["measure"]: r["limit"] for r in outlier_limits(df, method, gap).collect()}

    def lit(m: str) -> Column:
        return F.lit(lim.get(m)).cast(DEC)

    out = df.withColumn("net", capped(F.col("net"), lit("gross"))).withColumn(
        "gross", capped(F.col("gross"), lit("gross"))).withColumn(
        "mail_sum", capped(F.col("mail_sum"), lit("mail_sum"))).withColumn(
        "dispute_sum", capped(F.col("dispute_sum"), lit("dispute_sum")))
    return out.select(*DATASET_COLUMNS)


def outlier_report(df: DataFrame, method: str = "body", gap: float = 2.0) -> DataFrame:
    """Top values of each measure with their ratio to the next, marking the outliers.

    The number of rows shown is small (outliers + 5), so each measure is a
    distributed top-k (``TakeOrderedAndProject``); only the three limit rows
    reach the driver.
    """
    lim = {r["measure"]: r["n_above"] for r in outlier_limits(df, method, gap).collect()}
    values = measure_values(df)
    parts = []
    for m in MEASURES:
        keep = max(lim.get(m, 0), 1) + 5
        top = values.filter(F.col("measure") == m).orderBy(F.col("value").desc(), F.col("ticket_id").asc()).limit(
            keep + 1)
        w = Window.partitionBy("measure").orderBy(F.col("value").desc(), F.col("ticket_id").asc())
        top = top.withColumn("position", F.row_number().over(w).cast("int")).withColumn(
            "next_value", F.lead("value").over(w))
        total = values.filter(F.col("measure") == m).groupBy("measure").agg(F.count(F.lit(1)).alias("n"))
        top = top.join(total, "measure").filter(F.col("position") <= keep)
        parts.append(top.select(
            "measure", "position", "ticket_id", F.col("value").cast(DEC),
            F.when(F.col("position") < F.col("n"), (F.col("value") / F.col("next_value")).cast("double")).alias(
                "ratio_to_next"),
            (F.col("position") <= F.lit(lim.get(m, 0))).alias("is_outlier")))
    return reduce(DataFrame.unionByName, parts)


STATS_COLUMNS = ["n", "c", "e", "gross_sum", "gross_avg", "net_sum", "net_avg", "rvi", "m", "mail_sum", "mail_avg",
                 "d", "dispute_sum", "dispute_avg"]


def period_stats(ds: DataFrame) -> DataFrame:
    """One row of headline figures; RVI = total gross / pool size."""
    err = F.col("is_error") == 1
    a = ds.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("is_checked"), F.lit(0)).cast("bigint").alias("c"),
        F.coalesce(F.sum("is_error"), F.lit(0)).cast("bigint").alias("e"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("double").alias("gross_sum"),
        F.avg(F.when(err, F.col("gross"))).cast("double").alias("gross_avg"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("double").alias("net_sum"),
        F.avg(F.when(err, F.col("net"))).cast("double").alias("net_avg"),
        F.coalesce(F.sum("is_mail"), F.lit(0)).cast("bigint").alias("m"),
        F.coalesce(F.sum("mail_sum"), F.lit(0)).cast("double").alias("mail_sum"),
        F.avg("mail_sum").cast("double").alias("mail_avg"),
        F.coalesce(F.sum("is_dispute"), F.lit(0)).cast("bigint").alias("d"),
        F.coalesce(F.sum("dispute_sum"), F.lit(0)).cast("double").alias("dispute_sum"),
        F.avg("dispute_sum").cast("double").alias("dispute_avg"),
    )
    a = a.withColumn("rvi", F.when(F.col("n") > 0, F.col("gross_sum") / F.col("n")))
    return a.select(*STATS_COLUMNS)


# Rows of the comparison in order: (metric, kind, base) with kind plain, share (%) or pool-adjusted (*).
COMPARISON_ROWS = [
    ("n", "plain", "n"), ("c", "plain", "c"), ("c*", "adjusted", "c"), ("c%", "share", "c"),
    ("e", "plain", "e"), ("e*", "adjusted", "e"), ("e%", "share", "e"),
    ("gross_sum", "plain", "gross_sum"), ("gross_avg", "plain", "gross_avg"),
    ("net_sum", "plain", "net_sum"), ("net_avg", "plain", "net_avg"), ("rvi", "plain", "rvi"),
    ("m", "plain", "m"), ("m*", "adjusted", "m"), ("m%", "share", "m"),
    ("mail_sum", "plain", "mail_sum"), ("mail_avg", "plain", "mail_avg"),
    ("d", "plain", "d"), ("d*", "adjusted", "d"), ("d%", "share", "d"),
    ("dispute_sum", "plain", "dispute_sum"), ("dispute_avg", "plain", "dispute_avg"),
]


def _div(a: Column, b: Column) -> Column:
    return F.when(a.isNotNull() & b.isNotNull() & (b != 0), a / b)


def compare_periods(s1: DataFrame, s2: DataFrame) -> DataFrame:
    """The 22-row comparison of two one-row period_stats results."""
    one = s1.select(F.lit(1).alias("_k"), *[F.col(c).cast("double").alias(f"a_{c}") for c in STATS_COLUMNS]).join(
        s2.select(F.lit(1).alias("_k"), *[F.col(c).cast("double").alias(f"b_{c}") for c in STATS_COLUMNS]), "_k")
    rows = []
    for i, (metric, kind, base) in enumerate(COMPARISON_ROWS, start=1):
        a, b = F.col(f"a_{base}"), F.col(f"b_{base}")
        na, nb = F.col("a_n"), F.col("b_n")
        none = F.lit(None).cast("double")
        if kind == "plain":
            diff = b - a
            before, after, pct = a, b, _div(diff, a)
        elif kind == "share":
            before, after, diff, pct = _div(a, na), _div(b, nb), none, none
        else:
            star = nb * _div(a, na)
            before, after = none, none
            diff = F.when(star.isNotNull(), b - star)
            pct = _div(b, star) - 1
        rows.append(F.struct(F.lit(i).alias("ordinal"), F.lit(metric).alias("metric"), before.alias("before"),
                             after.alias("after"), diff.alias("difference"), pct.alias("percent")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def robustness(prev: DataFrame, curr: DataFrame, k: int = 10, large: float = 500.0) -> DataFrame:
    """RVI with and without each period's k largest tickets, and the count of large errors."""
    def one(ds: DataFrame, label: str) -> DataFrame:
        g = F.coalesce(F.col("gross"), F.lit(0))
        tot = ds.agg(F.lit(1).alias("_k"), F.count(F.lit(1)).alias("n"), F.sum(g).cast("double").alias("s"),
                     F.count_if((F.col("is_error") == 1) & (F.col("gross") >= large)).alias("n_large"))
        top = ds.withColumn("_g", g).orderBy(F.col("_g").desc(), F.col("ticket_id").asc()).limit(k).agg(
            F.lit(1).alias("_k"), F.count(F.lit(1)).alias("kn"),
            F.coalesce(F.sum("_g"), F.lit(0)).cast("double").alias("ks"))
        j = tot.join(top, "_k")
        rest = F.col("n") - F.col("kn")
        return j.select(F.lit(label).alias("period"), F.col("n").cast("bigint"),
                        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("rvi"),
                        F.when(rest > 0, (F.col("s") - F.col("ks")) / rest).alias("rvi_trimmed"),
                        F.col("n_large").cast("bigint"))
    return one(prev, "prev").unionByName(one(curr, "curr"))


def stack_parts(parts: dict[str, DataFrame]) -> DataFrame:
    """Stacks the conformed perimeter parts, keeping repeated tickets, tagged by perimeter; both must be there."""
    if set(parts) != {"global", "ru"}:
        raise ContractViolation(f"a period dataset needs its global and ru parts, got {sorted(parts)}")
    return reduce(DataFrame.unionByName, [conform_dataset(p).withColumn("perimeter", F.lit(name))
                                          for name, p in parts.items()])


def finalise_dataset(t: Tables, spark: SparkSession, root: str, cfg: Config = DEFAULT, period: str | None = None,
                     method: str = "body", publish_to: str | None = None, cohort: DataFrame | None = None) -> DataFrame:
    """Merges the ru and global parts of one period, checks them, reports repeats, caps and publishes.

    Nothing is published unless both parts exist and pass the contract, and a publication that fails
    leaves the one before in place.
    """
    stacked = stack_parts(perimeter_parts(t, spark, root, cfg, period or cfg.period, cohort))
    if publish_to is not None:
        repeats = duplicate_report(stacked.withColumn("ticket_id", F.col("ticket_id").cast("string")),
                                   source="perimeter").collect()
        for r in repeats:
            log.warning("tickets in %s: %d tickets, %d rows", r["sources"], r["n_tickets"], r["n_rows"])
    final = cap_outliers(stacked.select(*DATASET_COLUMNS), method, cfg.gap)
    if publish_to is not None:
        publish(final, publish_to)
        final = read_published(spark, publish_to)
    return final


def perimeter_parts(t: Tables, spark: SparkSession, root: str, cfg: Config, period: str,
                    cohort: DataFrame | None = None) -> dict[str, DataFrame]:
    """The global and ru impact parts of one period, from one validated cohort (built here unless given)."""
    # Every measure is per ticket, so the whole cohort is measured once (and written, being
    # one row per reviewed ticket) and then split by perimeter.
    if cohort is None:
        cohort = cohort_for(spark, root, cfg, None, period)
    whole = review_impact(t, cohort, cfg).checkpoint(eager=True)
    return {p: whole.filter(F.col("db_type") == p).drop("db_type") for p in ("global", "ru")}


def uncapped_dataset(t: Tables, spark: SparkSession, root: str, cfg: Config, period: str | None = None) -> DataFrame:
    return stack_parts(perimeter_parts(t, spark, root, cfg, period or cfg.period)).select(*DATASET_COLUMNS)


# ---------------------------------------------------------------- jobs

def run_conform_dataset(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return conform_dataset(review_impact(t, cohort_for(spark, root, cfg, cfg.perimeter), cfg).drop("db_type"))


def run_top_gap_limit(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return top_gap_limit(uncapped_dataset(Tables(spark, root), spark, root, cfg), cfg.gap)


def run_body_gap_limit(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return body_gap_limit(uncapped_dataset(Tables(spark, root), spark, root, cfg), cfg.gap)


def run_cap_outliers(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return cap_outliers(uncapped_dataset(Tables(spark, root), spark, root, cfg), "body", cfg.gap)


def run_finalise_dataset(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return finalise_dataset(Tables(spark, root), spark, root, cfg,
                            publish_to=fresh_dir(spark, f"dataset-{cfg.period}-w{cfg.weeks}"))


def period_dataset(spark: SparkSession, root: str, cfg: Config, period: str) -> DataFrame:
    return finalise_dataset(Tables(spark, root), spark, root, cfg, period=period)


def period_datasets(spark: SparkSession, root: str, cfg: Config, periods: Sequence[str]) -> list[DataFrame]:
    """The datasets of several periods, from one scan of each history; a ticket may be in several periods."""
    cohorts = [cohort_for(spark, root, cfg, None, p) for p in periods]
    own = Tables(spark, root).of_tickets(reduce(DataFrame.unionByName, [c.select("ticket_id") for c in cohorts]))
    return [finalise_dataset(own, spark, root, cfg, period=p, cohort=c) for p, c in zip(periods, cohorts, strict=True)]


def run_period_stats(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return period_stats(period_dataset(spark, root, cfg, cfg.period))


def run_compare_periods(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return compare_periods(*map(period_stats, period_datasets(spark, root, cfg, [cfg.prev_period, cfg.period])))


def run_outlier_report(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return outlier_report(uncapped_dataset(Tables(spark, root), spark, root, cfg), "body", cfg.gap)


def run_robustness(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    prev, curr = period_datasets(spark, root, cfg, [cfg.prev_period, cfg.period])
    return robustness(prev, curr, cfg.robust_k, cfg.robust_large)
