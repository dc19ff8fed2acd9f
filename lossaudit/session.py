"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


# Settings the jobs are written for on a large cluster: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, splits skewed partitions, and input splits and shuffle
# partitions are sized so that one task handles about 256 MB.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_cluster_settings(spark: SparkSession) -> SparkSession:
    """Applies ``CLUSTER_SETTINGS`` to a running session (runtime SQL settings only)."""
    for k, v in CLUSTER_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, app: str = "lossaudit") -> SparkSession:
    """A local session with the settings the jobs are written for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh folder of its own, which is then registered as
    the checkpoint folder too.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="lossaudit-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
