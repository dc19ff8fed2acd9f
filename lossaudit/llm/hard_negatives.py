"""Hard negatives of anchor vectors: rows of another label that score high, but not as high as a positive.

Every anchor meets all rows, in blocks of both, so no task holds more than two blocks. Within a task the
anchors form a spanning tree of short edges. Moving from an anchor to its child changes a row's score by
at most the length of the edge times the norm of the row. So the scores at the parent bound those at the
child, and only rows whose bounds reach into the child's window are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from .tables import written

BLOCK_ROWS, BLOCK_ANCHORS, TREE_ANCHORS = 8192, 8192, 256
POSITIVES, NEGATIVES = 5, 10
# A negative's score lies between these percentages of the positive's.
WINDOW_PERCENT = (30, 90)
SCALE = 256


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """(child, parent, distance) of a minimum spanning tree, parents first; the first point is the root."""
    squares = (points**2).sum(axis=1)
    nearest, distance = np.zeros(len(points), np.int64), np.full(len(points), np.inf)
    waiting, at, tree = np.ones(len(points), bool), 0, [(0, -1, 0.0)]
    waiting[:1] = False
    for _ in range(len(points) - 1):
        # Rounding may make these somewhat short, so each edge that is used is measured again.
        new = np.maximum(squares + squares[at] - 2 * (points @ points[at]), 0)
        closer = waiting & (new < distance)
        nearest[closer], distance[closer] = at, new[closer]
        at = int(np.argmin(np.where(waiting, distance, np.inf)))
        waiting[at] = False
        tree.append((at, int(nearest[at]), float(np.linalg.norm(points[at] - points[nearest[at]]))))
    return tree


def windowed_scores(points: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor of ``points``: the rows that score from ``low`` to ``high`` (a few others too), and their scores.

    The bounds of a row that was passed over at the parent grow by one more edge.
    """
    norms, bounds = np.sqrt((rows**2).sum(axis=1)), {}
    tree = spanning_tree(points)
    children = np.bincount([parent for _, parent, _ in tree[1:]], minlength=len(points))
    for child, parent, distance in tree:
        if parent < 0:
            reach = np.arange(len(rows))
            least, most = np.empty(len(rows)), np.empty(len(rows))
        else:
            slack = distance * norms * (1 + 1e-9) + 1e-3
            least, most = bounds[parent][0] - slack, bounds[parent][1] + slack
            reach = np.flatnonzero((most >= low[child]) & (least <= high[child]))
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
        found = (rows[reach] if len(reach) < len(rows) else rows) @ points[child]
        if children[child]:
            least[reach] = most[reach] = found
            bounds[child] = least, most
        yield child, reach, found


def best(scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, highest first, earlier places first among equals."""
    if len(scores) > 4 * most:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - most)[len(scores) - most])
        return some[np.argsort(-scores[some], kind="stable")[:most]]
    return np.argsort(-scores, kind="stable")[:most]


def vectors_of(column: pa.ChunkedArray) -> np.ndarray:
    """The components times ``SCALE``, rounded down; all vectors of a block have the same length."""
    each = column.combine_chunks()
    flat = each.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).reshape(len(each), len(flat) // max(len(each), 1))


def in_order(rows: pa.Table) -> pa.Table:
    """The rows by vec_id, equal ones once; they always lie in one block."""
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    if (ids[1:] == ids[:-1]).any():
        each = zip(ids.tolist(), rows["label"].to_pylist(), map(tuple, rows["vector"].to_pylist()), strict=True)
        rows = rows.take(pa.array(list({row: i for i, row in enumerate(each)}.values()), pa.int64()))
    return rows


def in_blocks(rows: DataFrame, anchors: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both tables dealt by hash into blocks, each block of one repeated for every block of the other."""
    sizes = [max(t.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0, 1) for t in (rows, anchors)]
    n_rows, n_anchors = -(-sizes[0] // BLOCK_ROWS), -(-sizes[1] // BLOCK_ANCHORS)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    return (rows.withColumn("row_block", block(n_rows)).withColumn("anchor_block", every(n_anchors)),
            anchors.withColumn("anchor_block", block(n_anchors)).withColumn("row_block", every(n_rows)))


def leading(found: DataFrame, keys: list[str], other: str, score: str, most: int) -> DataFrame:
    """The first ``most`` of each block's finds per key, numbered by ``rank``; equal finds count once."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW_PERCENT,
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score), rank from 1.

    A score is the inner product of two vectors whose components are 256 times the given ones, rounded down;
    it is exact below 2**53. An anchor's positives are its ``positives`` highest scoring other rows of the
    same label, and each gets its ``negatives`` highest scoring rows of other labels whose score lies in the
    ``window``, in percent of the positive's. Ties go to the smaller vec_id.

    Rows without vec_id, label or vector, or with a null or non-finite component, take no part. Vectors of
    different lengths don't meet. Equal rows count once. An anchor without positives or negatives has no row.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    each = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), F.col(embedding).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where("vec_id is not null and label is not null and vector is not null")
    each = each.where(F.forall("vector", finite)).withColumn("dims", F.size("vector"))
    anchors = written(each.where("is_anchor").drop("is_anchor"), "anchors")
    each = each.drop("is_anchor")

    def same_label(rows: pa.Table, chosen: pa.Table) -> pa.Table:
        rows = in_order(rows)
        ids, x, out = rows["vec_id"].to_numpy(), vectors_of(rows["vector"]) if len(rows) else None, []
        for i, v in zip(chosen["vec_id"].to_pylist(), vectors_of(chosen["vector"]) if len(rows) else (), strict=False):
            others = np.flatnonzero(ids != i)
            scores = (x @ v)[others]
            out += [(i, int(ids[others[k]]), int(scores[k])) for k in best(scores, positives)]
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), (pa.array(c, pa.int64()) for c in zip(*out, strict=True)), strict=False)) or {
            c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_id", "positive_score")})

    keys = ["dims", "label", "row_block", "anchor_block"]
    rows, chosen = in_blocks(each, anchors, ["dims", "label"])
    near = rows.groupBy(*keys).cogroup(chosen.groupBy(*keys)).applyInArrow(same_label, "anchor_id long, positive_id long, positive_score long")
    found = written(leading(near, ["anchor_id"], "positive_id", "positive_score", positives).drop("rank"), "positives")

    low, high = window
    names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")

    def other_labels(rows: pa.Table, chosen: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(rows) and len(chosen):
            rows = in_order(rows)
            ids, labels, x = rows["vec_id"].to_numpy(), np.array(rows["label"].to_pylist(), object), vectors_of(rows["vector"])
            numbers = {name: i for i, name in enumerate(dict.fromkeys(labels))}
            labels = np.array([numbers[name] for name in labels])
            for start in range(0, len(chosen), TREE_ANCHORS):
                part = chosen.slice(start, TREE_ANCHORS)
                wanted = [[(p["positive_id"], p["positive_score"]) for p in each] for each in part["positives"].to_pylist()]
                # A window below zero is empty: its lower end is the higher one.
                windows = [[(low * s / 100, high * s / 100) for _, s in each if s >= 0] or [(np.inf, -np.inf)] for each in wanted]
                least, most = (np.array([f(w[k] for w in each) for each in windows]) for k, f in ((0, min), (1, max)))
                anchor_ids, own = part["vec_id"].to_pylist(), [numbers.get(name, -1) for name in part["label"].to_pylist()]
                for i, reach, scores in windowed_scores(vectors_of(part["vector"]), x, least, most):
                    other = (labels[reach] != own[i]) & (scores >= least[i]) & (scores <= most[i])
                    reach, scores = reach[other], scores[other]
                    for positive, s in wanted[i]:
                        inside = np.flatnonzero((100 * scores >= low * s) & (100 * scores <= high * s))
                        out += [(anchor_ids[i], positive, s, int(ids[reach[inside[k]]]), int(scores[inside[k]])) for k in best(scores[inside], negatives)]
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(names, columns, strict=True)})

    with_positives = anchors.join(found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "vec_id")
    keys = ["dims", "row_block", "anchor_block"]
    rows, chosen = in_blocks(each, with_positives, ["dims"])
    far = rows.groupBy(*keys).cogroup(chosen.groupBy(*keys)).applyInArrow(other_labels, ", ".join(f"{n} long" for n in names))
    out = leading(far, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
