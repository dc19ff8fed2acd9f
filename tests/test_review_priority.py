"""Review priorities on made-up tickets whose corrections depend on their alert and loss."""

from __future__ import annotations

from pyspark.sql import functions as F

from lossaudit.plans.review_priority import review_priority, run_review_priority

from .conftest import sf_dir


def test_expected_corrections_by_hand(spark):
    cases = spark.createDataFrame([(1, "TPP", "1.1", 150), (2, "TPP", "1.1", 150), (3, "TPP", None, 0), (4, "TPP", "1.1", 199), (5, "TPP", None, 0),
                                   (6, "SWITCH", "3.1", None), (7, None, None, 7000)], "ticket_id long, segment string, check_code string, loss int")
    cases = cases.withColumn("loss", F.col("loss").cast("decimal(30,2)"))
    reviewed = spark.sql("select * from values (1L, 1, 90.0), (2L, 1, 30.0), (3L, 1, null), (5L, 0, 55.0), (99L, 1, 1000.0) as t(ticket_id, is_checked, gross)")
    got = [tuple(r)[:4] for r in review_priority(cases, reviewed, weight=2).orderBy("position").collect()]
    # All reviews: 120 / 3 = 40; TPP (120 + 80) / 5 = 40; with the alert (120 + 80) / 4 = 50, with its loss (120 + 100) / 4 = 55.
    # Without an alert (0 + 80) / 3 = 26.67, with loss 0 (0 + 53.33) / 3 = 17.78.
    assert [(p, i, float(e), n) for p, i, e, n in got] == [(1, 4, 55.0, 2), (2, 7, 40.0, 0), (3, 6, 40.0, 0), (4, 5, 17.78, 1)]
    assert [float(r.expected_usd) for r in review_priority(cases, reviewed.limit(0)).collect()] == [0.0] * 7


def test_first_fifth_finds_most_corrections(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("ticket_id"), F.when(F.col("id") % 2 == 0, "TPP").otherwise("SWITCH").alias("segment"),
        F.concat(F.lit("1."), F.pmod(F.xxhash64("id"), F.lit(10))).alias("check_code"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(900)).cast("decimal(30,2)").alias("loss"))
    truth = rows.select("ticket_id", F.lit(1).alias("is_checked"), F.when(F.col("check_code").isin("1.3", "1.7") & (F.pmod(F.xxhash64("ticket_id", F.lit(2)), F.lit(3)) > 0),
                                                                        F.col("loss")).otherwise(0).cast("decimal(30,2)").alias("gross"))
    ranked = review_priority(rows, truth.where("ticket_id < 3000"))
    first, every = ranked.join(truth.drop("is_checked"), "ticket_id").agg(F.sum(F.when(F.col("position") <= 600, F.col("gross"))), F.sum("gross")).first()
    assert ranked.count() == 3000 and float(first) > 0.9 * float(every)


def test_whole_extract_is_ranked_once(spark):
    rows = run_review_priority(spark, sf_dir("0.01")).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1)) and len({r.ticket_id for r in rows}) == len(rows) > 0
    assert rows[0].expected_usd >= rows[-1].expected_usd >= 0
