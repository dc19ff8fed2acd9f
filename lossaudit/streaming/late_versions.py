"""Daily monitor of versions recorded late (long after their edit time).

Each source table is read as a stream. Micro-batches are merged, by version
key, into a table of seen versions partitioned by (source, day of
``version_created_at``); the daily counts of the touched days are then
recomputed from that table. Exact repeats therefore count once however the
rows arrive, and the state only grows with the distinct versions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import SCHEMAS
from .merge import matching, merge_partitions, table_exists

# Version key of each table: payment and ticket versions have ids whose
# copies are identical rows; dispute versions are keyed by the whole row.
KEYS = {
    "payment_versions": ["row_version_id"],
    "ticket_versions": ["version_id"],
    "dispute_versions": None,
}


def version_rows(df: DataFrame, source: str) -> DataFrame:
    key = KEYS[source]
    if key is None:
        vkey = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)
    else:
        vkey = F.col(key[0]).cast("string")
    lag_h = (F.unix_micros(F.to_timestamp("version_created_at")) - F.unix_micros(F.to_timestamp("modified_dt"))) / 3.6e9
    return df.select(F.lit(source).alias("source"), F.to_date("version_created_at").alias("day"),
                     vkey.alias("vkey"), lag_h.alias("lag_hours"))


def daily_counts(seen: DataFrame, max_lag_hours: float) -> DataFrame:
    return seen.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("n_versions"), F.count_if(F.col("lag_hours") > max_lag_hours).alias("n_late"),
        F.max("lag_hours").alias("max_lag_hours"))


def process_batch(batch: DataFrame, source: str, seen_path: str, daily_path: str, max_lag_hours: float) -> None:
    rows = version_rows(batch, source).dropDuplicates(["source", "day", "vkey"])
    merge_partitions(rows, seen_path, ["source", "day"], ["source", "day", "vkey"], ["lag_hours"])
    spark = batch.sparkSession
    touched = rows.select("source", "day").distinct()
    seen = spark.read.parquet(seen_path).join(touched, ["source", "day"], "left_semi")
    counts = daily_counts(seen, max_lag_hours)
    merge_partitions(counts, daily_path, ["source"], ["source", "day"], ["n_versions"])


def run_monitor(spark: SparkSession, folder: str, base: str, max_lag_hours: float = 24.0) -> DataFrame:
    seen, daily = os.path.join(base, "seen"), os.path.join(base, "daily")
    for source in KEYS:
        stream = spark.readStream.schema(SCHEMAS[source]).parquet(matching(folder, f"{source}*.parquet"))
        q = (stream.writeStream
             .foreachBatch(lambda df, _id, s=source: process_batch(df, s, seen, daily, max_lag_hours))
             .option("checkpointLocation", os.path.join(base, "checkpoint", source))
             .trigger(availableNow=True).start())
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    if not table_exists(spark, daily):
        return spark.createDataFrame([], "source string, day date, n_versions bigint, n_late bigint, "
                                         "max_lag_hours double")
    return spark.read.parquet(daily).select("source", "day", "n_versions", "n_late", "max_lag_hours")


def run_late_version_monitor(spark: SparkSession, root: str, cfg=None) -> DataFrame:
    return run_monitor(spark, root, fresh_dir(spark, "late-versions"))
