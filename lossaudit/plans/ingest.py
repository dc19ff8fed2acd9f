"""Loading and scheduled jobs: clean version history, daily increments, edit sessions, FX coverage."""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..config import DEFAULT, Config
from ..functions.dates import lit_date
from ..operators.versions import current_payments_of
from ..session import fresh_dir, work_root
from ..sources.published import publish, read_published
from ..sources.tables import SCHEMAS, Tables, load_table
from ..streaming.merge import table_exists
from .audit import closed_in_period, payment_summary

log = logging.getLogger(__name__)


class SchemaMismatch(RuntimeError):
    """An extract's own schema differs from the declared one."""


def check_declared_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fails when the file's columns or types differ from the declared schema (footers only)."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    want = {f.name: f.dataType for f in SCHEMAS[name].fields}
    if found != want:
        diff = sorted(set(found.items()) ^ set(want.items()), key=str)
        raise SchemaMismatch(f"{path}: schema differs from {name}: {diff}")


def split_payment_versions(versions: DataFrame, tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): replayed rows dropped; rows of unknown tickets or dated before their ticket set aside."""
    v = versions.distinct()
    t = tickets.select(F.col("id").alias("_tid"), F.col("created_dt").alias("_created"))
    j = v.join(t, v["ticket_id"] == t["_tid"], "left")
    bad = F.col("_tid").isNull() | (F.col("modified_dt") < F.col("_created"))
    cols = versions.columns
    clean = j.filter(~bad).select(*cols).withColumn("modified_date", F.to_date("modified_dt"))
    quarantined = j.filter(bad).select(*cols, F.when(F.col("_tid").isNull(), "unknown ticket").otherwise(
        "dated before its ticket").alias("reason"))
    return clean, quarantined


def ingest_payment_versions(spark: SparkSession, extract: str, tickets: DataFrame, history: str,
                            quarantine: str) -> DataFrame:
    """Appends an extract to the history table partitioned by ``modified_date``; reloading changes nothing.

    The extract is merged with the touched partitions (distinct rows), the
    result is materialised in the checkpoint folder, and only those
    partitions are replaced. Impossible rows are published as the quarantine
    table, with those of earlier runs.
    """
    check_declared_schema(spark, extract, "payment_versions")
    work_root(spark)
    raw = spark.read.schema(SCHEMAS["payment_versions"]).parquet(extract)
    clean, quarantined = split_payment_versions(raw, tickets)
    merged = clean
    if table_exists(spark, history):
        touched = clean.select("modified_date").distinct()
        merged = spark.read.parquet(history).join(touched, "modified_date", "left_semi").select(
            *clean.columns).unionByName(clean).distinct()
    merged = merged.checkpoint(eager=True)
    (merged.hint("rebalance", "modified_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("modified_date")
     .parquet(history))
    if table_exists(spark, quarantine):
        quarantined = read_published(spark, quarantine).unionByName(quarantined)
    publish(quarantined.distinct(), quarantine)
    return spark.read.parquet(history)


def run_ingest_payment_versions(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    base = fresh_dir(spark, "payment-history")
    out = ingest_payment_versions(spark, os.path.join(root, "payment_versions.parquet"),
                                  load_table(spark, root, "tickets"), os.path.join(base, "history"),
                                  os.path.join(base, "quarantine"))
    cols = [f.name for f in SCHEMAS["payment_versions"].fields]
    return out.select(*cols, "modified_date")


# ---------------------------------------------------------------- daily increments

DAYS_DONE = T.StructType([T.StructField("day", T.DateType()), T.StructField("no", T.IntegerType()), T.StructField("run", T.StringType())])
SUMMARY_COLUMNS = "ticket_id bigint, resolve_date date, payout decimal(30,2), refund decimal(30,2), losses decimal(30,2)"


def completed_days(spark: SparkSession, progress: str) -> DataFrame:
    """Every day that was completed, with the newest run that did so."""
    done = spark.read.schema(DAYS_DONE).parquet(progress) if table_exists(spark, progress) else spark.createDataFrame([], DAYS_DONE)
    return done.groupBy("day").agg(F.max(F.struct("no", "run")).alias("r")).select("day", "r.*")


def rows_by_chunk(t: Tables, chunks: list[list[dt.date]]) -> tuple[DataFrame, DataFrame]:
    """Current payments and amendments of the tickets closed on these days, written by ``chunk``, the position of the day's list."""
    spark = t.spark
    calendar = spark.createDataFrame([(d, i) for i, chunk in enumerate(chunks) for d in chunk], "resolve_date date, chunk int")
    closed = closed_in_period(t.tickets, chunks[0][0], chunks[-1][-1]).select("ticket_id", F.to_date("resolve_dt").alias("resolve_date")).join(
        F.broadcast(calendar), "resolve_date").select("ticket_id", "chunk")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        rows = df.join(closed, "ticket_id")
        rows.hint("rebalance", "chunk").write.partitionBy("chunk").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return (stored(current_payments_of(t.payment_versions, closed), "daily-payments"), stored(t.amendment_versions, "daily-amendments"))


def payment_summary_daily_increment(t: Tables, out: str, first_day: dt.date, last_day: dt.date,
                                    cfg: Config = DEFAULT, chunk_days: int = 92, resume: bool = True) -> DataFrame:
    """Writes payment_summary day by day into ``resolve_date`` partitions, replacing only the days run.

    Days are processed in chunks, each one distributed job in a folder of its own. Only when it has
    been written are its days recorded, and a reader takes each day from its newest recorded run. So a day
    that lost all its tickets comes out empty, a stopped chunk leaves no trace in the result, and no file is
    ever replaced. With ``resume``, days already recorded are skipped, whichever range they were run in.
    The histories are read once per run and written by chunk, so a chunk only reads its own tickets' rows.
    """
    spark = t.spark
    progress = os.path.join(out, "_progress")
    table = os.path.join(out, "table")
    done = completed_days(spark, progress).collect()
    no = max((r["no"] for r in done), default=0)
    skipped = {r["day"] for r in done} if resume else set()
    days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    days = [d for d in days if d not in skipped]
    chunks = []
    while days:
        chunks.append([d for d in days if (d - days[0]).days < chunk_days])
        days = days[len(chunks[-1]):]
    payments, amendments = rows_by_chunk(t, chunks) if chunks else (None, None)
    for i, chunk in enumerate(chunks):
        no, run = no + 1, uuid.uuid4().hex
        own = F.col("chunk") == i
        s = payment_summary(t.tickets, t.payment_versions, amendments.where(own), t.fx_rates, cfg, chunk[0], chunk[-1],
                            current=payments.where(own))
        resolved = t.tickets.select(F.col("id").alias("ticket_id"), F.to_date("resolve_dt").alias("resolve_date"))
        part = s.join(resolved, "ticket_id").where(F.col("resolve_date").isin(chunk)).select(
            "ticket_id", "resolve_date", "payout", "refund", "losses")
        (part.hint("rebalance", "resolve_date").write.partitionBy("resolve_date")
         .parquet(os.path.join(table, f"run={run}")))
        spark.createDataFrame([(d, no, run) for d in chunk], DAYS_DONE).coalesce(1).write.mode("append").parquet(progress)
    if not table_exists(spark, progress):
        return spark.createDataFrame([], SUMMARY_COLUMNS)
    rows = spark.read.schema(SUMMARY_COLUMNS + ", run string").option("basePath", table).parquet(table)
    newest = completed_days(spark, progress).withColumnRenamed("day", "resolve_date")
    return rows.join(newest, ["resolve_date", "run"], "left_semi").select("ticket_id", "resolve_date", "payout", "refund", "losses")


def run_payment_summary_daily_increment(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return payment_summary_daily_increment(Tables(spark, root), fresh_dir(spark, "daily-summary"), cfg.start,
                                           cfg.end, cfg)


# ---------------------------------------------------------------- sessions

def edits(t: Tables) -> DataFrame:
    """Every edit with a known author: (author_id, ts, ticket_id), exact repeats once per table."""
    p = t.payment_versions.distinct().select(F.col("modified_by_id").alias("author_id"), F.col("modified_dt").alias("ts"),
                                             "ticket_id", F.lit("p").alias("src"), F.col("row_version_id").alias("rid"))
    d = t.dispute_versions.distinct().select(F.col("modified_by_id").alias("author_id"), F.col("modified_dt").alias("ts"),
                                             "ticket_id", F.lit("d").alias("src"),
                                             F.xxhash64(*t.dispute_versions.columns).alias("rid"))
    a = t.amendment_versions.distinct().select(F.col("created_by_id").alias("author_id"), F.col("created_dt").alias("ts"),
                                               "ticket_id", F.lit("a").alias("src"), F.col("amendment_id").alias("rid"))
    return p.unionByName(d).unionByName(a).filter(F.col("author_id").isNotNull())


def activity_sessions(e: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Editing sessions per author: a gap above ``gap_minutes`` starts a new one.

    A busy author is split by hour: windows run per (author, hour), and each
    hour learns the previous edit time from a small per-author table of
    hourly last-edit times. Session numbers come from a running count of
    session starts over that table, so no task holds all of one author.
    """
    gap = gap_minutes * 60 * 1_000_000
    e = e.withColumn("us", F.unix_micros(F.to_timestamp("ts"))).withColumn(
        "hour", F.floor(F.col("us") / F.lit(3_600_000_000)))
    order = ["us", "src", "rid"]
    w = Window.partitionBy("author_id", "hour").orderBy(*order)
    e = e.withColumn("prev_us", F.lag("us").over(w))
    hours = e.groupBy("author_id", "hour").agg(F.max("us").alias("last_us"))
    wh = Window.partitionBy("author_id").orderBy("hour")
    hours = hours.withColumn("prev_hour_last", F.lag("last_us").over(wh))
    e = e.join(hours.select("author_id", "hour", "prev_hour_last"), ["author_id", "hour"])
    prev = F.coalesce(F.col("prev_us"), F.col("prev_hour_last"))
    e = e.withColumn("start", (prev.isNull() | ((F.col("us") - prev) > gap)).cast("int"))
    starts = e.groupBy("author_id", "hour").agg(F.sum("start").alias("k"))
    starts = starts.withColumn("offset", F.coalesce(F.sum("k").over(
        wh.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    e = e.join(starts.select("author_id", "hour", "offset"), ["author_id", "hour"])
    e = e.withColumn("session_no", F.col("offset") + F.sum("start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per = e.groupBy("author_id", "session_no").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("n_edits"))
    tickets = e.select("author_id", "session_no", "ticket_id").distinct().groupBy("author_id", "session_no").agg(
        F.count("ticket_id").alias("n_tickets"))
    return per.join(tickets, ["author_id", "session_no"], "left").select(
        "author_id", "session_start", "session_end", "n_edits", F.coalesce("n_tickets", F.lit(0)).alias("n_tickets"))


def run_reviewer_activity_sessions(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return activity_sessions(edits(Tables(spark, root)))


# ---------------------------------------------------------------- FX coverage

def fx_rate_coverage(fx: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Days without a rate per currency pair, with the length of the gap they belong to.

    Each pair's day range is generated with ``sequence`` (pairs x days is the
    calendar, bounded by the range) and anti-joined with the rates.
    """
    pairs = fx.select("currency_from", "currency_to").distinct()
    days = pairs.withColumn("missing_date", F.explode(F.sequence(lit_date(start), lit_date(end))))
    have = fx.select("currency_from", "currency_to", F.col("actual_date").alias("missing_date"))
    miss = days.join(have, ["currency_from", "currency_to", "missing_date"], "left_anti")
    w = Window.partitionBy("currency_from", "currency_to").orderBy("missing_date")
    miss = miss.withColumn("grp", F.date_sub(F.col("missing_date"), F.row_number().over(w).cast("int")))
    wg = Window.partitionBy("currency_from", "currency_to", "grp")
    return miss.withColumn("gap_days", F.count(F.lit(1)).over(wg).cast("int")).select(
        "currency_from", "currency_to", "missing_date", "gap_days")


def run_fx_rate_coverage(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return fx_rate_coverage(Tables(spark, root).fx_rates, cfg.start, cfg.end)
