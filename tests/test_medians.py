"""Exact medians against Spark's own, which holds a whole group in memory."""

from __future__ import annotations

from pyspark.sql import functions as F

from lossaudit.operators.medians import group_medians


def test_medians_of_large_small_and_null_groups(spark):
    # Group 0 holds most rows, many of them equal; NULL is a group; group 8 has two values, group 9 none.
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 3 > 0, 0).when(F.col("id") % 11 > 0, F.col("id") % 7).alias("k"), F.lit("x").alias("j"),
        F.when(F.col("id") % 5 == 0, F.lit(12.34)).otherwise(F.exp(F.pmod(F.xxhash64("id"), F.lit(1800)) / 100) - 3000).cast("decimal(30,2)").alias("v"))
    few = spark.createDataFrame([(8, "x", 0.01), (8, "x", 9999999.99), (9, "x", None), (10, "x", -0.05), (10, "x", 999.0), (10, "x", 1000.0)], "k long, j string, v double")
    rows = rows.union(few.select("k", "j", F.col("v").cast("decimal(30,2)"))).checkpoint(eager=True)
    got = {r.k: r["median"] for r in group_medians(rows, ["k", "j"], "v").collect()}
    expected = {r.k: r.m for r in rows.groupBy("k").agg(F.percentile(F.col("v").cast("double"), F.lit(0.5)).alias("m")).where("m is not null").collect()}
    assert got.keys() == expected.keys() and len(got) >= 9 and 9 not in got
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in got)
