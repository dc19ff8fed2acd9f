"""Streaming and incremental jobs: any batching, restarts, reloads and resumes give the same table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lossaudit.operators.versions import current_payments
from lossaudit.plans import ingest
from lossaudit.sources.tables import SCHEMAS, Tables, load_table
from lossaudit.streaming import late_versions, payment_state
from lossaudit.streaming.merge import matching, merge_partitions

from .compare import normalise
from .conftest import sf_dir

COLS = [f.name for f in SCHEMAS["payment_versions"].fields]


def rows_of(df):
    return normalise(tuple(r) for r in df.collect())


def split_into_files(df, folder, parts, prefix):
    """Writes ``df`` as ``parts`` single-file extracts in a shuffled row order."""
    shuffled = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        tmp = os.path.join(folder, f"_tmp-{prefix}-{i}")
        shuffled.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        path = os.path.join(folder, f"{prefix}-{i}.parquet")
        os.rename(os.path.join(tmp, name), path)
        paths.append(path)
    return paths


def test_state_stream_equals_current_payments_across_batches_and_restart(spark):
    root = sf_dir("0.001")
    versions = load_table(spark, root, "payment_versions")
    expected = rows_of(current_payments(versions).select(*COLS))
    base = tempfile.mkdtemp(prefix="state-stream-")
    src, staged = os.path.join(base, "src"), os.path.join(base, "staged")
    os.makedirs(src)
    os.makedirs(staged)
    files = split_into_files(versions, staged, 3, "payment_versions")
    state, ck = os.path.join(base, "state"), os.path.join(base, "ck")
    # First run sees two files; the third arrives after a stop and the job resumes from its checkpoint.
    for f in files[:2]:
        os.rename(f, os.path.join(src, os.path.basename(f)))
    payment_state.run_state_stream(spark, src, state, ck, files_per_batch=1)
    os.rename(files[2], os.path.join(src, os.path.basename(files[2])))
    payment_state.run_state_stream(spark, src, state, ck, files_per_batch=1)
    assert rows_of(payment_state.read_state(spark, state)) == expected
    # A replay of every file into the same state changes nothing.
    payment_state.run_state_stream(spark, src, state, os.path.join(base, "ck2"), files_per_batch=2)
    assert rows_of(payment_state.read_state(spark, state)) == expected


def test_late_version_monitor_does_not_depend_on_batches(spark):
    root = sf_dir("0.001")
    whole = late_versions.run_monitor(spark, root, tempfile.mkdtemp(prefix="late-a-"))
    folder = tempfile.mkdtemp(prefix="late-src-")
    for name in late_versions.KEYS:
        split_into_files(load_table(spark, root, name), folder, 3, name)
    split = late_versions.run_monitor(spark, folder, tempfile.mkdtemp(prefix="late-b-"))
    assert rows_of(whole) == rows_of(split)
    assert whole.count() > 0


def test_streams_read_extracts_that_are_folders_of_files(spark, tmp_path):
    root = sf_dir("0.001")
    for name in late_versions.KEYS:
        load_table(spark, root, name).repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    state = payment_state.run_current_payment_state_stream(spark, str(tmp_path))
    assert rows_of(state) == rows_of(current_payments(load_table(spark, root, "payment_versions")).select(*COLS))
    tickets = spark.read.parquet(matching(str(tmp_path), "ticket_versions*.parquet"))
    assert tickets.count() == load_table(spark, root, "ticket_versions").count()


def test_daily_increment_resume_and_rerun(spark):
    t = Tables(spark, sf_dir("0.001"))
    first, last = dt.date(2025, 1, 1), dt.date(2025, 12, 31)
    a = tempfile.mkdtemp(prefix="daily-a-")
    whole = rows_of(ingest.payment_summary_daily_increment(t, a, first, last, chunk_days=400))
    b = tempfile.mkdtemp(prefix="daily-b-")
    ingest.payment_summary_daily_increment(t, b, first, dt.date(2025, 6, 30), chunk_days=60)
    resumed = rows_of(ingest.payment_summary_daily_increment(t, b, first, last, chunk_days=60))
    assert whole == resumed and len(whole) > 0
    rerun = rows_of(ingest.payment_summary_daily_increment(t, b, first, last, chunk_days=30, resume=False))
    assert rerun == whole


def test_daily_increment_reads_the_payment_history_once(spark, tmp_path, monkeypatch):
    t, reads = Tables(spark, sf_dir("0.001")), []
    monkeypatch.setattr("lossaudit.operators.versions.current_payments", lambda pv: reads.append(1) or current_payments(pv))
    ingest.payment_summary_daily_increment(t, str(tmp_path), dt.date(2025, 1, 1), dt.date(2025, 6, 30), chunk_days=60)
    assert len(reads) == 1


def test_a_day_with_most_rows_is_written_by_several_tasks(spark, tmp_path):
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.range(200_000).selectExpr("id", "if(id % 10 = 0, id % 7, 0) as day", "1 as version")
        merge_partitions(rows, str(tmp_path / "table"), ["day"], ["id"], ["version"])
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(list((tmp_path / "table" / "day=0").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "table")).count() == 200_000
