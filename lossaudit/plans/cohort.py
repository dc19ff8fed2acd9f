"""Reviewers' weekly sheets: loading, validation, routing, de-duplication and the cohort.

Sheets arrive as text exactly as typed. Everything here stays text until a
value is validated; the one eager step is the validation gate, which counts
problems before a cohort is written.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Config
from ..functions.dates import parse_sheet_date
from ..functions.text import is_blank, is_digits, is_true_text, not_blank, trim_ws
from ..session import fresh_dir, work_root
from ..sources.review_files import write_cohort
from ..sources.tables import Tables

log = logging.getLogger(__name__)

HYPERLINK = r'(?i)=HYPERLINK\(\s*"([^"]*)"'


class CohortRejected(RuntimeError):
    """Raised when sheets fail validation; nothing has been written."""


def formula_link(formula: Column) -> Column:
    """First quoted argument of a ``=HYPERLINK("url", ...)`` formula, else NULL."""
    return F.nullif(F.regexp_extract(formula, HYPERLINK, 1), F.lit(""))


def repair_links(raw: DataFrame) -> DataFrame:
    """Fills a blank ``ticket_link`` from the hyperlink formula left in the sheet."""
    from_formula = is_blank(F.col("ticket_link")) & formula_link(F.col("ticket_link_formula")).isNotNull()
    link = F.when(not_blank(F.col("ticket_link")), F.col("ticket_link")).otherwise(
        formula_link(F.col("ticket_link_formula")))
    return raw.select("source_file", "row_no", link.alias("link"), from_formula.alias("repaired"))


def load_review_exports(raw: DataFrame) -> DataFrame:
    """One row per real sheet row: period and category from the path, unified header, repaired link."""
    parts = F.split(F.col("source_file"), "/")
    name = F.element_at(parts, -1)
    r = raw.filter(~name.startswith("~$"))
    link = F.when(not_blank(F.col("ticket_link")), F.col("ticket_link")).otherwise(
        formula_link(F.col("ticket_link_formula")))
    r = r.select(
        "source_file", "row_no",
        F.element_at(parts, 2).alias("period"), F.element_at(parts, 3).alias("category"),
        "ticket_id",
        F.coalesce(F.col("state_date"), F.col("resolve_date")).alias("state_date"),
        link.alias("ticket_link"), "log",
        F.coalesce(F.col("com"), F.col("comm")).alias("com"),
        "dop_check", "min_weekly_change_counter",
    )
    empty = reduce(lambda a, b: a & b, [is_blank(F.col(c)) for c in
                                        ("ticket_id", "ticket_link", "log", "com", "dop_check")])
    return r.filter(~empty)


def perimeter_of(link: Column, cfg: Config) -> Column:
    """'ru' or 'global' from the trimmed link's prefix (case-sensitive); NULL when none matches."""
    t = trim_ws(link)
    out = F.lit(None).cast("string")
    for prefix, name in reversed(cfg.link_prefixes):
        out = F.when(t.startswith(prefix), F.lit(name)).otherwise(out)
    return F.when(not_blank(link), out)


PROBLEMS = (
    "blank ticket_id", "bad ticket_id", "blank state_date", "bad state_date",
    "blank ticket_link", "unknown link host", "dop_check not true",
)


def problem_flags(rows: DataFrame, cfg: Config) -> list[Column]:
    tid, sd, link, dop = (F.col(c) for c in ("ticket_id", "state_date", "ticket_link", "dop_check"))
    return [
        is_blank(tid),
        not_blank(tid) & ~is_digits(tid),
        is_blank(sd),
        not_blank(sd) & parse_sheet_date(sd).isNull(),
        is_blank(link),
        not_blank(link) & perimeter_of(link, cfg).isNull(),
        not_blank(dop) & ~is_true_text(dop),
    ]


def validate_review_exports(rows: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(source_file, problem, n_rows) for every problem found; empty when all sheets pass.

    One aggregate per sheet with a conditional count per problem, then an
    unpivot of that small per-sheet table.
    """
    flags = problem_flags(rows, cfg)
    per_file = rows.groupBy("source_file").agg(
        *[F.count_if(f).alias(f"p{i}") for i, f in enumerate(flags)])
    stacked = per_file.select("source_file", F.explode(F.array(*[
        F.struct(F.lit(name).alias("problem"), F.col(f"p{i}").alias("n_rows")) for i, name in enumerate(PROBLEMS)
    ])).alias("x")).select("source_file", "x.problem", "x.n_rows")
    return stacked.filter(F.col("n_rows") > 0)


def sheet_date_order(c: Column) -> Column:
    """Sort key putting parsed dates first (earliest first) and unparsable ones last."""
    d = parse_sheet_date(c)
    return F.struct(d.isNull().cast("int").alias("unparsed"), d.alias("d"))


def dedupe_reviews(rows: DataFrame, mode: str = "cohort", carried: Sequence[str] = ()) -> DataFrame:
    """One row per ticket id: a filled log first, then (cohort mode) the earliest date, then input order.

    ``carried`` names further columns of that row to return.
    """
    r = rows.filter(is_digits(F.col("ticket_id"))).withColumn("tid", trim_ws(F.col("ticket_id")).cast("bigint"))
    keys = [is_blank(F.col("log")).cast("int").alias("k0")]
    if mode == "cohort":
        keys.append(sheet_date_order(F.col("state_date")).alias("k1"))
    elif mode != "marks":
        raise ValueError(mode)
    packed = F.struct(*keys, F.col("source_file"), F.col("row_no"), F.col("state_date"), F.col("log"), F.col("com"), *carried)
    g = r.groupBy("tid").agg(F.min(packed).alias("b"), F.count(F.lit(1)).alias("n_rows"))
    return g.select(F.col("tid").alias("ticket_id"), F.col("b.state_date").alias("state_date"),
                    F.col("b.log").alias("log"), F.col("b.com").alias("com"),
                    F.col("b.source_file").alias("source_file"), F.col("b.row_no").alias("row_no"), "n_rows",
                    *(F.col(f"b.{c}").alias(c) for c in carried))


def ticket_id_from_link(rows: DataFrame) -> DataFrame:
    """Ticket id from the digits after the last '/tickets/' at the end of the link."""
    r = rows.filter(not_blank(F.col("ticket_link")))
    digits = F.nullif(F.regexp_extract(trim_ws(F.col("ticket_link")), r"/tickets/([0-9]+)$", 1), F.lit(""))
    tid = F.when(not_blank(F.col("ticket_id")), trim_ws(F.col("ticket_id")))
    return r.select("source_file", "row_no", digits.alias("_digits"), tid.alias("_tid")).select(
        "source_file", "row_no", F.col("_digits").cast("bigint").alias("link_ticket_id"),
        (F.col("_tid") == F.col("_digits")).alias("id_matches"))


def links_without_id(ids: DataFrame) -> DataFrame:
    """The rows whose link holds no ticket id: errors to report."""
    return ids.filter(F.col("link_ticket_id").isNull()).select("source_file", "row_no")


def report_rows(bad: DataFrame, problem: str) -> int:
    """Writes every bad row to a report table of its own and logs its path; returns how many there are."""
    path = fresh_dir(bad.sparkSession, "report")
    bad.write.parquet(path)
    n = bad.sparkSession.read.schema(bad.schema).parquet(path).count()
    if n:
        log.error("%s: %d rows, listed in %s", problem, n, path)
    return n


def route_perimeter(rows: DataFrame, cfg: Config = DEFAULT, strict: bool = False) -> DataFrame:
    """db_type per row from its link prefix, NULL for an unknown one; reports those rows, and fails on them if strict."""
    out = rows.select("source_file", "row_no", perimeter_of(F.col("ticket_link"), cfg).alias("db_type"), "ticket_link")
    n = report_rows(out.where("db_type is null").drop("db_type"), "link with an unknown prefix")
    if n and strict:
        raise CohortRejected(f"{n} rows have a link with an unknown prefix")
    return out.drop("ticket_link")


def duplicate_report(rows: DataFrame, source: str = "source_file") -> DataFrame:
    """Repeating tickets grouped by the sorted list of sources they appear in.

    Rows are first counted per (ticket, source), so each ticket's list is
    built from its distinct sources, then expanded back to one entry per row.
    """
    r = rows.filter(is_digits(F.col("ticket_id"))).withColumn("tid", trim_ws(F.col("ticket_id")).cast("bigint"))
    per_src = r.groupBy("tid", F.col(source).alias("src")).agg(F.count(F.lit(1)).alias("k"))
    per_ticket = per_src.groupBy("tid").agg(
        F.sum("k").alias("n"), F.sort_array(F.collect_list(F.struct("src", "k"))).alias("parts"))
    rep = per_ticket.filter(F.col("n") >= 2).select(
        "n", F.array_join(F.flatten(F.transform("parts", lambda p: F.array_repeat(p["src"], p["k"].cast("int")))),
                          " | ").alias("sources"))
    return rep.groupBy("sources").agg(F.count(F.lit(1)).alias("n_tickets"), F.sum("n").alias("n_rows"))


def cohort_profile(rows: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Rows, tickets, duplicates, logged tickets and date range per (category, db_type).

    Two aggregation levels (per ticket, then per group) replace distinct
    counts, so no Expand and no per-group sets are built.
    """
    r = rows.filter(is_digits(F.col("ticket_id"))).select(
        "category", perimeter_of(F.col("ticket_link"), cfg).alias("db_type"),
        trim_ws(F.col("ticket_id")).cast("bigint").alias("tid"),
        parse_sheet_date(F.col("state_date")).alias("sd"), not_blank(F.col("log")).alias("logged"),
    ).filter(F.col("sd").isNotNull() & F.col("db_type").isNotNull())
    per_ticket = r.groupBy("category", "db_type", "tid").agg(
        F.count(F.lit(1)).alias("k"), F.max(F.col("logged").cast("int")).alias("lg"),
        F.min("sd").alias("lo"), F.max("sd").alias("hi"))
    g = per_ticket.groupBy("category", "db_type").agg(
        F.sum("k").alias("n_rows"), F.count(F.lit(1)).alias("n_tickets"),
        F.sum("lg").cast("bigint").alias("n_logged"), F.min("lo").alias("min_state_date"),
        F.max("hi").alias("max_state_date"))
    return g.select("category", "db_type", "n_rows", "n_tickets",
                    (F.col("n_rows") - F.col("n_tickets")).alias("n_duplicate_rows"), "n_logged",
                    "min_state_date", "max_state_date")


KNOWN_CATEGORIES = ("main", "closed", "zero_losses")


def select_review_rows(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Older cohort rule: first weekly changes of main and closed sheets, all zero-loss rows.

    No rule covers sheets of another category: they are reported with their row counts, and fail the job if strict.
    """
    unknown = rows.filter(~F.coalesce(F.col("category").isin(*KNOWN_CATEGORIES), F.lit(False)))
    n = report_rows(unknown.groupBy("source_file").agg(F.count("*").alias("n_rows")), "sheet of an unknown category")
    if n and strict:
        raise CohortRejected(f"{n} sheets have an unknown category")
    keep = (F.col("category") == "zero_losses") | (
        F.col("category").isin("main", "closed") & (trim_ws(F.col("min_weekly_change_counter")) == "1"))
    return rows.filter(~is_true_text(F.col("dop_check")) & F.coalesce(keep, F.lit(False))).select(
        "source_file", "row_no", "category", "ticket_id")


def period_rows(rows: DataFrame, period: str, category: str | None = None) -> DataFrame:
    out = rows.filter(F.col("period") == period)
    if category is not None:
        out = out.filter(F.col("category") == category)
    return out


def build_cohort(rows: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Validated rows to one cohort row per ticket (no validation here; see ``prepare_cohort``)."""
    r = rows.filter(~is_true_text(F.col("dop_check"))).withColumn("db_type", perimeter_of(F.col("ticket_link"), cfg))
    d = dedupe_reviews(r, "cohort", ["db_type"])
    return d.select("ticket_id", parse_sheet_date(F.col("state_date")).alias("state_date"), "log", "com", "db_type")


def prepare_cohort(rows: DataFrame, period: str, cfg: Config = DEFAULT, category: str | None = None,
                   out_path: str | None = None) -> DataFrame:
    """The deduplicated cohort of one period; refuses to build if any sheet fails validation."""
    p = period_rows(rows, period, category)
    n = report_rows(validate_review_exports(p, cfg), f"sheet problem in {period}")
    if n:
        raise CohortRejected(f"period {period}: {n} sheet problems; no cohort written")
    cohort = build_cohort(p, cfg)
    if out_path is not None:
        write_cohort(cohort, out_path)
    return cohort


def attach_marks(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Carries log and com marks onto the fresh zero-loss weekly sheets by (week file, ticket).

    Returns (attached rows, orphan marks). A ticket marked in two weeks has two marks; within a week a filled
    log comes first, then input order. An extract row without a mark gets blank marks; a logged mark that
    matches no extract row is an orphan.
    """
    r = rows.filter(is_digits(F.col("ticket_id"))).select(
        "source_file", "row_no", "category", "log", "com", F.element_at(F.split(F.col("source_file"), "/"), -1).alias("week_file"),
        trim_ws(F.col("ticket_id")).cast("bigint").alias("tid"))
    extract = r.filter(F.col("category") == "zero_losses").select("source_file", "row_no", "week_file", "tid")
    given = r.filter(~F.col("category").eqNullSafe("zero_losses") & (not_blank(F.col("log")) | not_blank(F.col("com"))))
    first = F.struct(is_blank(F.col("log")).alias("unlogged"), "source_file", "row_no", "log", "com")
    marks = given.groupBy("week_file", "tid").agg(F.min(first).alias("m"))
    attached = extract.join(marks, ["week_file", "tid"], "left").select(
        "source_file", "row_no", F.col("tid").alias("ticket_id"), F.coalesce("m.log", F.lit("")).alias("log"),
        F.coalesce("m.com", F.lit("")).alias("com"), F.col("m").isNotNull().alias("matched"))
    orphans = marks.where("not m.unlogged").join(extract, ["week_file", "tid"], "left_anti").select(
        "week_file", F.col("tid").alias("ticket_id"), "m.source_file", "m.row_no", "m.log", "m.com")
    return attached, orphans


# ---------------------------------------------------------------- jobs

def loaded(spark: SparkSession, root: str) -> DataFrame:
    return load_review_exports(Tables(spark, root).review_exports)


def run_load_review_exports(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return loaded(spark, root)


def run_validate_review_exports(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return validate_review_exports(loaded(spark, root), cfg)


def run_prepare_cohort(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return prepare_cohort(loaded(spark, root), cfg.period, cfg, out_path=fresh_dir(spark, "cohort"))


def run_repair_review_links(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return repair_links(Tables(spark, root).review_exports)


def run_ticket_id_from_link(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    ids = ticket_id_from_link(loaded(spark, root))
    report_rows(links_without_id(ids), "link without a ticket id")
    return ids


def run_route_perimeter(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return route_perimeter(loaded(spark, root), cfg)


def run_dedupe_reviews(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return dedupe_reviews(loaded(spark, root), "cohort")


def run_duplicate_report(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return duplicate_report(loaded(spark, root))


def run_cohort_profile(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return cohort_profile(period_rows(loaded(spark, root), cfg.period), cfg)


def run_select_review_rows(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return select_review_rows(loaded(spark, root))


def run_attach_marks(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """The marked extract, and below it every logged mark that matched nothing (``matched`` is false, ``in_extract`` too)."""
    attached, orphans = attach_marks(loaded(spark, root))
    lost = orphans.drop("week_file").withColumn("matched", F.lit(False)).withColumn("in_extract", F.lit(False))
    return attached.withColumn("in_extract", F.lit(True)).unionByName(lost)


def cohort_for(spark: SparkSession, root: str, cfg: Config, perimeter: str | None = None,
               period: str | None = None) -> DataFrame:
    """The validated cohort of a period, optionally one perimeter's part.

    A cohort is bounded by review capacity (one row per reviewed ticket), so
    it is written once to the checkpoint folder; every measure then scans
    that small table instead of re-deriving it from the sheets.
    """
    work_root(spark)
    c = prepare_cohort(loaded(spark, root), period or cfg.period, cfg).checkpoint(eager=True)
    if perimeter is not None:
        c = c.filter(F.col("db_type") == perimeter)
    return c


def known_sheets(rows: DataFrame, categories: Sequence[str] = KNOWN_CATEGORIES) -> DataFrame:
    return rows.filter(F.col("category").isin(*categories))
