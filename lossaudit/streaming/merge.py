"""Partition-scoped upserts for streaming sinks.

A micro-batch touches few partitions of the target table. ``merge_partitions``
reads only those partitions, combines them with the batch, keeps one row per
key (the largest ``order``), materialises the result through the reliable
checkpoint folder (so the write never reads what it overwrites), and
replaces exactly those partitions with dynamic partition overwrite. Replaying
a batch gives the same table, which makes the sink idempotent.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.versions import latest_by
from ..session import work_root


def matching(folder: str, glob: str) -> str:
    """Path for a stream over all extracts in ``folder`` named like ``glob``, each a single file or a folder of files."""
    # The braces make it a pattern even without wildcards: a stream takes a plain path for a folder.
    return os.path.join(folder, "{" + glob + "}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one data file or partition folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p))


def merge_partitions(batch: DataFrame, path: str, partition_cols: Sequence[str], keys: Sequence[str],
                     order: Sequence[str]) -> None:
    """Upsert ``batch`` into the Parquet table at ``path`` (latest ``order`` wins per key)."""
    spark = batch.sparkSession
    work_root(spark)
    parts = list(partition_cols)
    cols = batch.columns
    merged = batch
    if table_exists(spark, path):
        touched = batch.select(*parts).distinct()
        old = spark.read.parquet(path).join(touched, parts, "left_semi").select(*cols)
        merged = old.unionByName(batch)
    best = latest_by(merged, list(keys), list(order), cols=[c for c in cols if c not in keys]).select(*cols)
    best = best.checkpoint(eager=True)
    (best.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))
