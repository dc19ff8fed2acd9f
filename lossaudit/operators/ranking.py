"""Global ordering without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
``global_row_number`` instead range-partitions and sorts the data, writes it
once to the reliable checkpoint folder (so both passes see the same
partitions), counts rows per partition, and adds each partition's offset to
the in-partition index that ``monotonically_increasing_id`` encodes. Only
one number per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_root


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Adds a 1-based position in ``order`` (ties must be broken by the caller)."""
    spark = df.sparkSession
    work_root(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = sorted(tagged.groupBy("_pid").count().collect())
    offsets, run = [], 0
    for row in counts:
        offsets.append((row["_pid"], run))
        run += row["count"]
    off = spark.createDataFrame(offsets or [(0, 0)], T.StructType([
        T.StructField("_pid", T.IntegerType()), T.StructField("_off", T.LongType())]))
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = tagged.join(F.broadcast(off), "_pid").withColumn(name, F.col("_off") + local_index + 1)
    return out.drop("_pid", "_mid", "_off")


def order_extract(df: DataFrame, order: Sequence[Column], limit: int | None = None) -> DataFrame:
    """Sorts an extract for delivery; with ``limit`` Spark plans a distributed top-k instead of a full sort."""
    out = df.orderBy(*order)
    return out.limit(limit) if limit is not None else out
