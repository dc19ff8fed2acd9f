"""Turns raw documents into packed training sequences, stage by stage.

Each stage works on everything that the one before it kept. Between stages the documents are written as
Parquet to the cluster's shared work folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossaudit.llm import circulant_minhash, packing, pair_ranking, rule_votes, secrets
from lossaudit.llm.tables import read_table, tokenizer_file, written


TEXTS_PER_BATCH = 1000


def short_batches(spark: SparkSession) -> None:
    """Has Spark hand whole texts to Python in batches of at most ``TEXTS_PER_BATCH``, since each may be long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_PER_BATCH:
        spark.conf.set(name, str(TEXTS_PER_BATCH))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a ranking learned from the labels scores below 0.5."""
    short_batches(spark)
    return pair_ranking.keep_better(docs, pair_ranking.learn_from(docs, read_table(spark, sf_dir, "labels")))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules' votes together speak against."""
    short_batches(spark)
    return rule_votes.keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    short_batches(spark)
    return circulant_minhash.keep_one_of_each(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    short_batches(spark)
    return secrets.redact_secrets(docs, tokenizer_file()).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the documents and packs them into training windows."""
    short_batches(spark)
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("minhash near-dedup", near_dedup),
    ("secret scan", secret_scan),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
