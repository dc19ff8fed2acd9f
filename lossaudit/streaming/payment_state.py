"""Current payment state kept up to date from a stream of version rows.

The stream's micro-batches are reduced to the latest version per payment
and upserted by ``payment_id`` into a state table partitioned by a hash
bucket of the id, so each batch rewrites only the buckets it touches.
Progress lives in the stream checkpoint; a restart resumes from it, and a
replayed batch leaves the table unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.versions import latest_by
from ..session import fresh_dir
from ..sources.tables import SCHEMAS
from .merge import matching, merge_partitions, table_exists

BUCKETS = 64
ORDER = ["modified_dt", "row_version_id"]


def version_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None):
    reader = spark.readStream.schema(SCHEMAS["payment_versions"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(matching(folder, glob))


def upsert_batch(batch: DataFrame, state_path: str, buckets: int = BUCKETS) -> None:
    cols = [f.name for f in SCHEMAS["payment_versions"].fields]
    latest = latest_by(batch, ["payment_id"], ORDER, cols=[c for c in cols if c != "payment_id"]).select(*cols)
    latest = latest.withColumn("bucket", F.pmod(F.xxhash64("payment_id"), F.lit(buckets)).cast("int"))
    merge_partitions(latest, state_path, ["bucket"], ["payment_id"], ORDER)


def run_state_stream(spark: SparkSession, folder: str, state_path: str, checkpoint: str, glob: str = "*.parquet",
                     files_per_batch: int | None = None) -> None:
    """Processes every available version file, then stops (a scheduled, restartable run)."""
    q = (version_stream(spark, folder, glob, files_per_batch).writeStream
         .foreachBatch(lambda df, _id: upsert_batch(df, state_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    if not table_exists(spark, state_path):
        return spark.createDataFrame([], SCHEMAS["payment_versions"])
    cols = [f.name for f in SCHEMAS["payment_versions"].fields]
    return spark.read.parquet(state_path).select(*cols)


def run_current_payment_state_stream(spark: SparkSession, root: str, cfg=None) -> DataFrame:
    base = fresh_dir(spark, "payment-state")
    state, ck = os.path.join(base, "state"), os.path.join(base, "checkpoint")
    run_state_stream(spark, root, state, ck, glob="payment_versions.parquet")
    return read_state(spark, state)
