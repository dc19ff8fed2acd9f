"""Near-duplicate vectors by lattice hashing.

Random projections take each vector to eight dimensions, where the nearest point of the E8 lattice names
its cell. Close vectors often share a cell or lie in neighbouring ones, so each vector also probes the
nearest neighbours of its cell, in several tables with projections of their own. Vectors that meet in a
cell are compared by cosine.

Equal vectors are compared once, as a class. Each cell is compared within a task that holds a bounded part
of it and lets the rest pass by; a fuller cell is split into several such parts. A pair counts only in the
first cell where it meets. So tasks send out each vector's number of links and as few links as connect the
groups, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .tables import read_table, written

TABLES, PROBES = 10, 4
PART = 4000
COSINE = 0.93
GRID = 2.0**20
PAIRS_AT_ONCE = 200_000
CELLS = "label string, dims int, place int, cell long, home boolean, id long, times long, unit binary"
FOUND = "a long, b long, links long"


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(x[odd] - near[odd]).argmax(axis=1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1.0, -1.0)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest lattice points: integers with an even sum, or the same moved by a half everywhere."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


@lru_cache(maxsize=1)
def neighbours() -> np.ndarray:
    """The 240 shortest lattice vectors, which lead from a cell to its neighbours."""
    out = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            v = np.zeros(8)
            v[i], v[j] = a, b
            out.append(v)
    return np.array(out + [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) == 1])


@lru_cache(maxsize=64)
def projection(table: int, dims: int) -> np.ndarray:
    """Eight random orthogonal directions, stretched so that a cell is about as wide as links are long."""
    full = np.linalg.qr(np.random.default_rng([table, dims]).normal(size=(max(dims, 8), 8)))[0]
    return full[:dims] * np.sqrt(max(dims, 8)) / 2


def cell_numbers(points: np.ndarray) -> np.ndarray:
    """A 64-bit number for each lattice point."""
    factors = np.random.default_rng(5).integers(1, 2**63, 8, dtype=np.int64) | 1
    with np.errstate(over="ignore"):
        return ((2 * points).astype(np.int64) * factors).sum(axis=1)


def cells_of(units: np.ndarray, table: int) -> np.ndarray:
    """The cell of each unit vector, then the ``PROBES`` neighbouring cells that are nearest to it.

    The products are sums of whole numbers below 2**53, exact in any order, so every task finds the same cells.
    """
    at = np.rint(units.astype(float) * GRID) @ np.rint(projection(table, units.shape[1]) * GRID) / GRID**2
    home = nearest_e8(at)
    towards = (at - home) @ neighbours().T
    best = np.argpartition(-towards, PROBES, axis=1)[:, :PROBES]
    return np.stack([cell_numbers(home), *(cell_numbers(home + neighbours()[best[:, i]]) for i in range(PROBES))], axis=1)


def in_cells(classes: DataFrame, with_vectors: bool) -> DataFrame:
    """Each class in its home cell and the probed ones of every table."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["vector"]])
            for dims in np.unique(sizes):
                for rows in np.array_split(np.flatnonzero(sizes == dims), -(-int((sizes == dims).sum()) // 2000)):
                    some = batch.take(pa.array(rows))
                    vectors = some["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
                    vectors = unit(vectors).astype(np.float32)
                    raw = vectors.view(f"V{4 * dims}").reshape(-1).tolist() if with_vectors else [b""] * len(rows)
                    for table in range(TABLES):
                        cells = cells_of(vectors, table)
                        for i in range(PROBES + 1):
                            yield pa.RecordBatch.from_arrays([
                                some["label"], pa.array(np.full(len(rows), dims, np.int32)), pa.array(np.full(len(rows), table, np.int32)),
                                pa.array(cells[:, i]), pa.array(np.full(len(rows), i == 0)), some["id"], some["times"], pa.array(map(bytes, raw), pa.binary()),
                            ], names=["label", "dims", "place", "cell", "home", "id", "times", "unit"])

    return classes.select("id", "label", "vector", "times").mapInArrow(place, CELLS)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; the first division keeps very large or small components in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rounding(dims: int) -> float:
    """How far a cosine in single precision can be off. Pairs this close to the limit are compared in double precision."""
    return (dims + 8) * 2.0**-24


def first_meetings(units: np.ndarray, i: np.ndarray, j: np.ndarray, table: int, cell: int) -> np.ndarray:
    """Positions of the pairs of rows (i, j) that meet in no cell before this one, by table and number of the cell."""
    left = np.arange(len(i))
    for t in range(table + 1):
        rows, ends = np.unique(np.concatenate([i[left], j[left]]), return_inverse=True)
        if not len(rows):
            break
        cells = cells_of(units[rows], t)
        x, y = cells[ends[: len(left)]], cells[ends[len(left) :]]
        # Two rows meet in the home cell of either if the other lies there or probes it.
        at_x, at_y = (y == x[:, :1]).any(axis=1), (x == y[:, :1]).any(axis=1)
        if t == table:
            at_x, at_y = at_x & (x[:, 0] < cell), at_y & (y[:, 0] < cell)
        left = left[~(at_x | at_y)]
    return left


def spanning(i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Positions of pairs (i, j) that connect what all pairs connect, fewer than there are rows."""
    rows, ends = np.unique(np.concatenate([i, j]), return_inverse=True)
    a, b, group, kept = ends[: len(i)], ends[len(i) :], np.arange(len(rows)), [np.empty(0, np.int64)]
    while True:
        x, y = group[a], group[b]
        split = np.flatnonzero(x != y)
        if not len(split):
            return np.concatenate(kept)
        upper, first = np.unique(np.maximum(x, y)[split], return_index=True)
        kept.append(split[first])
        onto = np.arange(len(rows))
        onto[upper] = np.minimum(x, y)[split][first]
        while (onto[onto] != onto).any():
            onto = onto[onto]
        group = onto[group]


def compared(units: np.ndarray, ids: np.ndarray, times: np.ndarray, held: int, new: int, least: float, table: int, cell: int) -> Iterator[pa.RecordBatch]:
    """Compares each row from position ``new`` on with those before it among the first ``held`` ones.

    Gives, for pairs that meet here first: (id, null, number of linked vectors) per row, (a, b, null) for links
    that connect what all links found here connect, and (a, b, 0) for pairs too close to the limit to tell.
    """
    off, links = rounding(units.shape[1]), np.zeros(len(ids))
    ends, unsure = [np.empty((2, 0), np.int64)], [np.empty((2, 0), np.int64)]
    for at in range(new, len(ids), 500):
        close = units[: min(held, at + 500)] @ units[at : at + 500].T
        every_i, every_j = np.nonzero(close >= least - off)
        for some in range(0, len(every_i), PAIRS_AT_ONCE):
            i, j = every_i[some : some + PAIRS_AT_ONCE], every_j[some : some + PAIRS_AT_ONCE]
            sure = close[i, j] >= least + off
            j = j + at
            own = np.flatnonzero((i < j) & (ids[i] != ids[j]))
            own = own[first_meetings(units, i[own], j[own], table, cell)]
            i, j, sure = i[own], j[own], sure[own]
            unsure.append(np.stack([ids[i[~sure]], ids[j[~sure]]]))
            i, j = i[sure], j[sure]
            links += np.bincount(i, times[j], len(ids)) + np.bincount(j, times[i], len(ids))
            ends.append(np.stack([i, j])[:, spanning(i, j)])
    i, j = np.concatenate(ends, axis=1)
    tree, linked = spanning(i, j), np.flatnonzero(links)
    a, b = np.concatenate(unsure, axis=1)
    for first, second, n in (
        (ids[linked], pa.nulls(len(linked), pa.int64()), pa.array(links[linked].astype(np.int64))),
        (ids[i[tree]], pa.array(ids[j[tree]]), pa.nulls(len(tree), pa.int64())), (a, pa.array(b), pa.array(np.zeros(len(a), np.int64))),
    ):
        if len(first):
            yield pa.RecordBatch.from_arrays([pa.array(first), second, n], names=["a", "b", "links"])


def compare_cells(least: float):
    """Compares rows that come sorted by cell and part, held ones first: each with the held ones before it."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            keys = [batch[c].to_numpy(zero_copy_only=False) for c in ("dims", "place", "cell", "part")]
            labels = batch["label"].dictionary_encode()
            codes, names = labels.indices.to_numpy(), labels.dictionary.to_pylist()
            changed = np.any([k[1:] != k[:-1] for k in [codes, *keys]], axis=0) if batch.num_rows else []
            bounds = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
            ids, times, hold = batch["id"].to_numpy(), batch["times"].to_numpy(), batch["held"].to_numpy(zero_copy_only=False)
            for start, end in zip(bounds, bounds[1:], strict=False):
                if start == end:
                    continue
                dims, table, cell, _ = key = tuple(k[start] for k in keys)
                if (names[codes[start]], key) != current:
                    current = names[codes[start]], key
                    held = [np.empty((0, dims), np.float32), np.empty(0, np.int64), np.empty(0, np.int64)]
                    if not hold[start] or (end - start == 1 and end < batch.num_rows):
                        continue
                raw = b"".join(batch["unit"].slice(start, end - start).to_pylist())
                own = [np.frombuffer(raw, np.float32).reshape(end - start, -1), ids[start:end], times[start:end]]
                before, more = len(held[1]), int(hold[start:end].sum())
                rows = [np.concatenate(x) for x in zip(held, own, strict=True)]
                yield from compared(*rows, before + more, before, least, int(table), int(cell))
                held = [x[: before + more] for x in rows]

    return compare


def linked_classes(classes: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Links between different classes, enough of them to connect every group, and (id, others): how many vectors each is linked with.

    ``least`` is the cosine in double precision from which on two classes are linked.
    """
    cell = ["label", "dims", "place", "cell"]
    full = in_cells(classes, with_vectors=False).where("home").groupBy(cell).count().where(F.col("count") > PART).select(
        *cell, F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    # A home row is held in its own part and passes the parts before it; a probing row passes all parts.
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    visits = F.sequence(F.lit(0), F.when(F.col("home"), own).otherwise(F.col("parts") - 1))
    rows = in_cells(classes, with_vectors=True).join(full, cell, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.select("*", F.explode(visits).alias("part")).withColumn("held", F.col("home") & (F.col("part") == own))
    together = rows.select(*cell, "part", "held", "id", "times", "unit").repartition(*cell, "part").sortWithinPartitions(*cell, "part", F.desc("held"))
    found = written(together.mapInArrow(compare_cells(least), FOUND), "found")

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        each = ((np.array(x.as_py()), np.array(y.as_py())) for x, y in zip(left, right, strict=True))
        return pa.array([bool(np.dot(unit(x[None])[0], unit(y[None])[0]) >= least) for x, y in each], pa.bool_())

    side = lambda key, vector, times: classes.select(F.col("id").alias(key), F.col("vector").alias(vector), F.col("times").alias(times))
    near = found.where("links = 0").join(side("a", "x", "times_a"), "a").join(side("b", "y", "times_b"), "b")
    near = written(near.where(linked("x", "y")).select("a", "b", "times_a", "times_b"), "near-limit")
    counts = found.where("b is null").select("a", "links").union(near.select("a", "times_b")).union(near.select("b", "times_a"))
    return found.where("links is null").select("a", "b").union(near.select("a", "b")), counts.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("others"))


def near_duplicate_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", least: float = COSINE,
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (the smallest vec_id that links reach), kept.

    Only vectors of equal label and length are compared. A vector that is null, empty, zero or holds a null
    or non-finite component, and one without label or vec_id, links with nothing and is kept. Repeated rows
    count as vectors of their own.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), F.col(embedding).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    rows = rows.select("vec_id", "label", F.when(usable, F.transform("vector", lambda x: x + F.lit(0.0))).alias("vector"))
    classes = written(rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("times")), "vectors")
    links, others = linked_classes(classes, least)
    found = classes.join(others, "id", "left").join(components(links), "id", "left").select(
        "label", "vector", (F.col("times") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_lattice_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of the same label with a cosine of 0.93 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
