"""A quality score learned from preferences between documents.

Every labelled good document is preferred to every labelled bad one. A Bradley-Terry model explains such
preferences by the difference of two scores; its weights are learned by logistic loss on all these pairs. The score at the quantile that parts good from bad labels becomes 0.5.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from .tables import each_text, read_table, written

# Scores this close count as equal while learning; those beyond FARTHEST widths share a range.
WIDTH = 0.1
FARTHEST = 300
ROWS_PER_ARRAY = 10_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Shares of bytes: capitals, digits, each of some marks, all other marks.
CLASSES = [bytes(range(65, 91)), b"0123456789", b"!", b"|", b"#*$%&<>", b".,;:?", b"\n", b"\"'()[]{}/\\=+_-@~^`"]


def features(text: str) -> list[float]:
    """Features of the whole text; an empty text has its own fixed values."""
    words = WORD.findall(text)
    n = max(len(words), 1)
    raw = text.encode("utf-8", "replace")
    shares = [(len(raw) - len(raw.translate(None, c))) / max(len(raw), 1) for c in CLASSES]
    lines = [x for x in text.split("\n") if x.strip()]
    common = Counter(words).most_common(1)[0][1] if words else 0
    shares += [
        1 - len(set(words)) / n if words else 0.0,
        1 - len(set(zip(words, words[1:], strict=False))) / max(n - 1, 1) if len(words) > 1 else 0.0,
        1 - len(set(lines)) / max(len(lines), 1) if lines else 0.0,
        common / n if len(words) > 20 else 0.0,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
    ]
    length = np.log1p(len(words))
    return [length, max(0.0, 4 - length), len(raw) / n / 10, *shares, *(np.log1p(100 * s) for s in shares)]


def add_features(docs: DataFrame, text: str = "text", name: str = "features") -> DataFrame:
    """Adds the features of every whole text, null as empty. A column already named as ``name`` says is replaced."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([features(t) for t in each_text(texts)], pa.list_(pa.float64()))

    return docs.withColumn(name, measure(F.col(text).cast("string")))


@dataclass(frozen=True)
class Ranking:
    """Weights per feature, and the raw score that counts as 0.5."""

    weights: tuple[float, ...]
    middle: float

    def raw(self, features: Column) -> Column:
        products = F.zip_with(features, F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        return F.aggregate(products, F.lit(0.0), lambda a, b: a + b)

    def score(self, features: Column) -> Column:
        return 1 / (1 + F.exp(F.lit(self.middle) - self.raw(features)))


def moments(rows: np.ndarray, good: np.ndarray, weights: np.ndarray) -> dict[tuple[bool, int], list]:
    """Per class and narrow range of scores: number of rows, sum of their features and of the features' products."""
    places = np.clip(np.floor(rows @ weights / WIDTH), -FARTHEST, FARTHEST).astype(int)
    out = {}
    for of_class in (True, False):
        for place in np.unique(places[good == of_class]):
            x = rows[(good == of_class) & (places == place)]
            out[of_class, int(place)] = [len(x), x.sum(axis=0), x.T @ x]
    return out


def add_moments(a: dict, b: dict) -> dict:
    return {k: [x + y for x, y in zip(a[k], b[k], strict=True)] if k in a and k in b else a.get(k) or b[k] for k in a.keys() | b.keys()}


def newton_step(sums: dict, weights: np.ndarray, ridge: float) -> np.ndarray:
    """The step for the mean logistic loss of all pairs of a good and a bad row.

    Rows of one range count with its mean score, so the work does not grow with the number of pairs.
    """
    (n, x, xx), (m, y, yy) = ([np.array(part) for part in zip(*(v for (good, _), v in sums.items() if good == of_class), strict=True)]
                              for of_class in (True, False))
    ahead = (x @ weights / n)[:, None] - (y @ weights / m)[None, :]
    lost = 1 / (1 + np.exp(np.clip(ahead, -500, 500)))
    bend, pairs = lost * (1 - lost), n.sum() * m.sum()
    slope = ((lost @ m) @ x - (n @ lost) @ y) / pairs - ridge * weights
    mixed = x.T @ bend @ y
    curve = np.tensordot(bend @ m, xx, 1) + np.tensordot(n @ bend, yy, 1) - mixed - mixed.T
    return np.linalg.solve(curve / pairs + ridge * np.eye(len(weights)), slope)


def learn(labelled: DataFrame, ridge: float = 1e-3, steps: int = 30) -> Ranking:
    """Fits all pairs of a good and a bad row of (good, features) by Newton steps; with one class only, all score 0.5.

    ``labelled`` is read once per step, as arrays that Spark keeps for each partition.
    """
    def arrays(rows: Iterable[Row]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while some := list(islice(rows, ROWS_PER_ARRAY)):
            yield np.array([r["features"] for r in some]), np.array([r["good"] for r in some], bool)

    parts = labelled.select("good", "features").rdd.mapPartitions(arrays).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def total(center: np.ndarray, scale: np.ndarray, w: np.ndarray) -> dict:
            return parts.map(lambda p: moments((p[0] - center) * scale, p[1], w)).treeAggregate({}, add_moments, add_moments)

        size = len(features(""))
        w, one = np.zeros(size), np.ones(size)
        first = total(w, one, w)
        if len(first) < 2:
            return Ranking((0.0,) * size, 0.0)
        n, x, _ = (sum(v[i] for v in first.values()) for i in range(3))
        center = x / n
        spread = np.sqrt(sum(np.diag(v[2]) for v in total(center, one, w).values()) / n)
        scale = np.where(spread > 1e-9, 1 / np.maximum(spread, 1e-9), 0.0)
        for _ in range(steps):
            step = newton_step(total(center, scale, w), w, ridge)
            w = w + step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
            if np.abs(step).max() < 1e-3:
                break
    finally:
        parts.unpersist()
    ranking = Ranking(tuple((w * scale).tolist()), 0.0)
    bad = sum(v[0] for (good, _), v in first.items() if not good)
    middle = labelled.agg(F.percentile_approx(ranking.raw(F.col("features")), bad / n, 100_000)).first()[0]
    return Ranking(ranking.weights, middle)


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def learn_from(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Ranking:
    """Learns from every labelled row that isn't held out; null labels don't count."""
    chosen = labels.where(F.col(label).isNotNull() & ~held_out()).select("doc_id", (F.col(label) == 1).alias("good"))
    rows = add_features(docs.select("doc_id", "text").join(bounded_broadcast(chosen), "doc_id")).select("good", "features")
    return learn(written(rows, "labelled-features"))


def keep_better(docs: DataFrame, ranking: Ranking, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with their own columns; null and empty texts have the same fixed score."""
    scored = add_features(docs.select(F.struct("*").alias("row"), F.col("text")))
    return scored.where(ranking.score(F.col("features")) >= least).select("row.*")


def run_pair_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ranking = learn_from(docs, read_table(spark, folder, "labels"))
    scored = add_features(docs).select("doc_id", ranking.score(F.col("features")).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
