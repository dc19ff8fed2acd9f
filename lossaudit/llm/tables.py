"""Reading the operators' tables, and helpers for Arrow functions over text."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir

TEXTS_PER_SLICE = 500


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the cluster's shared work folder and reads it back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def each_text(column: pa.Array) -> Iterator[str]:
    """The texts of a column, null as empty, turned into Python strings a slice at a time."""
    for start in range(0, len(column), TEXTS_PER_SLICE):
        for text in column.slice(start, TEXTS_PER_SLICE).to_pylist():
            yield text or ""


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of Arrow batches as tuples, a slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_PER_SLICE):
            part = batch.slice(start, TEXTS_PER_SLICE)
            yield from zip(*(c.to_pylist() for c in part.columns), strict=True)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
