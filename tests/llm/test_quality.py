"""Rule votes and pair ranking: counts against plain statements, verdicts on made-up texts and held-out labels."""

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from lossaudit.llm import pair_ranking, rule_votes

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def plain_counts(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    in_repeats = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = text.split("\n")
    dup = sum(1 for i, x in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", x) and x in lines[:i])
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(in_repeats)


def test_counts_equal_the_plain_statement():
    r = random.Random(2)
    texts = ["", " \n\t ", "a b c d e a b c d e", "x x x x x x x", "é\xa0f g\n\n\nsame\nsame\n same", "## | <>", "a b c d e f\n" * 3]
    texts += ["".join(r.choice(["a ", "b ", "c\n", "d#", "\x0b", " ", "é"]) for _ in range(r.randint(1, 80))) for _ in range(300)]
    for text in texts:
        assert rule_votes.counts(text)[0] == plain_counts(text), repr(text)


def sample(spark):
    # Made up: clean prose, prose spoilt in three ways, and texts with little or nothing in them.
    r, words = random.Random(4), "river stone walked early market bread under light carried along seven quiet doors behind".split()
    prose = lambda: " ".join(r.choice(words) for _ in range(80)).capitalize() + "."
    texts = [prose() for _ in range(300)]
    texts += [" ".join(w + "$$$" for w in prose().split()) for _ in range(20)] + [" | ".join(prose().split()) for _ in range(20)]
    texts += [" ".join(w.upper() + "!!" for w in prose().split()) for _ in range(20)] + ["too short", "", None]
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, rules string")


def test_votes_part_clean_from_spoilt(spark):
    docs = sample(spark)
    kept = rule_votes.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(range(300)) and {r.rules for r in kept.collect()} == {"own"}
    assert rule_votes.keep_good(docs.limit(0)).count() == 0


def test_votes_keep_their_direction():
    r = np.random.default_rng(1)
    _, weights = rule_votes.estimate(r.integers(-1, 2, (500, 8)), np.ones(500))
    assert (weights[:, 0] <= 0).all() and (weights[:, 2] >= 0).all()


def test_ranking_learns_held_out_labels(spark):
    got = pair_ranking.run_pair_ranking(spark, DATA).join(spark.read.parquet(f"{DATA}/labels.parquet"), "doc_id").where("held_out")
    right = got.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_ranking_without_labels_or_texts(spark):
    docs = sample(spark)
    none = spark.createDataFrame([], "doc_id long, quality int")
    ranking = pair_ranking.learn_from(docs, none)
    scores = pair_ranking.add_features(docs).select(ranking.score(F.col("features")).alias("s")).collect()
    assert {r.s for r in scores} == {0.5} and len(scores) == docs.count()
    one_class = docs.select("doc_id", F.lit(1).alias("quality"))
    assert pair_ranking.keep_better(docs, pair_ranking.learn_from(docs, one_class)).count() == docs.count()
    assert pair_ranking.keep_better(docs.limit(0), ranking).columns == docs.columns


def test_ranking_learns_from_all_pairs(spark):
    r, size = np.random.default_rng(3), len(pair_ranking.features(""))
    x, good = r.normal(size=(120, size)), np.arange(120) % 3 > 0
    x[good, :3] += 0.7
    rows = spark.createDataFrame([(bool(g), v.tolist()) for g, v in zip(good, x, strict=True)], "good boolean, features array<double>")
    pairs = ((x[good][:, None] - x[~good][None]) / x.std(axis=0)).reshape(-1, size)
    w = np.zeros(size)
    for _ in range(30):
        lost = 1 / (1 + np.exp(pairs @ w))
        curve = (pairs * (lost * (1 - lost))[:, None]).T @ pairs / len(pairs) + 1e-3 * np.eye(size)
        w += np.linalg.solve(curve, pairs.T @ lost / len(pairs) - 1e-3 * w)
    assert np.allclose(np.array(pair_ranking.learn(rows).weights) * x.std(axis=0), w, atol=0.02 * np.abs(w).max())
