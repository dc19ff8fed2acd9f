"""Hard negatives against a plain comparison of all rows."""

import numpy as np
from pyspark.sql import functions as F

from lossaudit.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def plain(rows, is_anchor):
    fine = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float))) for i, label, v, _ in rows
            if label is not None and v is not None and None not in v and np.isfinite(v).all()]
    out = []
    for i, label, v in fine:
        if is_anchor(i):
            ranked = sorted((-int(v @ w), j, other) for j, other, w in fine if len(w) == len(v))
            for s, p in [(-s, j) for s, j, other in ranked if other == label and j != i][:5]:
                inside = [(-t, j) for t, j, other in ranked if other != label and 30 * s <= -100 * t <= 90 * s][:10]
                out += [(i, p, k + 1, j, s, t) for k, (t, j) in enumerate(inside)]
    return sorted(out)


def made_up_rows():
    """Vectors near a few centres, many equal scores, and odd rows."""
    r = np.random.default_rng(5)
    centres = r.normal(size=(6, 8))
    rows = [(i, int(r.integers(0, 3)), np.round(centres[i % 6] + r.normal(size=8) * 0.4, 1).tolist(), "x") for i in range(900)]
    odd = [(None, rows[0][2]), (1, None), (1, [float("nan")] * 8), (1, [None] * 8), (1, [float("inf")] * 8), (1, [1.0, 2.0]), (2, [1.0, 1.0]), (1, [3.0, 1.0]), (1, []), (2, []), (1, [0.0] * 8)]
    return rows + [(1000 + 10 * k, label, v, "x") for k, (label, v) in enumerate(odd)]


def test_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch):
    rows = made_up_rows()
    table, want = spark.createDataFrame(rows, SCHEMA), plain(rows, lambda i: i % 10 == 0)
    assert len(want) > 2000
    for block in (8192, 100):
        monkeypatch.setattr(mining, "BLOCK_ROWS", block)
        monkeypatch.setattr(mining, "BLOCK_ANCHORS", block // 4)
        got = mining.hard_negatives(table.union(table.limit(200)).repartition(3), F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, got.collect())) == want
    assert mining.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_pass_over_rows_and_lose_none():
    r = np.random.default_rng(6)
    points, rows = np.round(256 * (r.normal(size=8) + 0.05 * r.normal(size=(40, 8)))), np.round(256 * r.normal(size=(2000, 8)))
    truth, scored = points @ rows.T, 0
    low, high = np.quantile(truth, 0.9, axis=1), np.quantile(truth, 0.95, axis=1)
    for i, reach, scores in mining.windowed_scores(points, rows, low, high):
        assert (scores == truth[i, reach]).all()
        assert set(np.flatnonzero((truth[i] >= low[i]) & (truth[i] <= high[i]))) <= set(reach)
        scored += len(reach)
    assert scored < 0.5 * truth.size
