"""The pipeline's stages one after the other on the smallest documents."""

import os

import corpus_pipeline
from lossaudit.llm.tables import read_table, written

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_each_stage_takes_effect_and_keeps_the_columns(spark):
    docs = read_table(spark, DATA, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = written(stage(spark, docs, DATA), "stage")
        if name != "packing":
            assert out.columns == columns
            counts.append(out.count())
            docs = out
    assert counts[0] > counts[1] >= counts[2] > counts[3] == counts[4] > 0.5 * counts[0]
    assert docs.where("text rlike 'token = \"[0-9a-f]{40}'").count() == 0
    assert {r.doc_id for r in out.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}


def test_whole_run_returns_packed_pieces(spark):
    pieces = corpus_pipeline.run(spark, DATA)
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0 < pieces.count()
