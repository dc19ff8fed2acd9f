"""Near-duplicate documents by circulant MinHash.

One permutation scatters the shingles, a second one, shifted by one place for each coordinate, gives the
whole signature. Documents that agree in a band of coordinates are candidates, and candidates are linked
if their full shingle sets are similar enough.

Groups of copies can be of any size, so no step pairs up all members of a group:

- documents with equal sets are one class, compared once;
- in a small bucket all classes are compared, in a large one each with the most central class, that is
  the one found in the most and largest buckets. Edited copies resemble their source more than each other;
- classes of a large bucket that are still in different components go through an exact prefix join: two
  sets that are similar enough must share one of their rarest shingles, near the front of both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..operators.joins import bounded_broadcast
from .components import components
from .tables import each_text, read_table, written

ROWS, BANDS = 6, 24
UNIVERSE_BITS = 22
SMALL_BUCKET = 32
SHINGLE_WORDS, SIMILARITY_PERCENT = 5, 80

_second: list[np.ndarray] = []


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing step: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words; a shorter text is one run, no words are none."""
    words = text.encode("utf-8", "replace").lower().split()  # of bytes, these two know ASCII letters and spaces only
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = len(words) - size + 1
    out = np.zeros(runs, np.uint64)
    for i in range(size):
        out = mixed(out + hashes[i : i + runs])
    return np.unique(out)


def signature(found: np.ndarray) -> np.ndarray:
    """``ROWS * BANDS`` minima under one permutation, shifted by one place from each to the next."""
    width, size = ROWS * BANDS, 1 << UNIVERSE_BITS
    if not _second:
        order = np.random.default_rng(11).permutation(size).astype(np.uint32)
        _second.append(np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:width]]), width))
    places = (found >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)
    return np.min([_second[0][places[i : i + 4096]].min(axis=0) for i in range(0, len(places), 4096)], axis=0)


def band_keys(found: np.ndarray) -> np.ndarray:
    rows = signature(found).astype(np.uint64).reshape(BANDS, ROWS)
    keys = np.zeros(BANDS, np.uint64)
    for i in range(ROWS):
        keys = mixed(keys + rows[:, i] + np.uint64(1))
    return keys.view(np.int64)


def fingerprints(docs: DataFrame, size: int, doc_id: str, text: str) -> DataFrame:
    """doc_id, n_shingles, same (a 128-bit hash of the set, null if empty) and bands."""

    @F.arrow_udf("struct<n_shingles:long,same:binary,bands:array<long>>")
    def measure(texts: pa.Array) -> pa.Array:
        numbers, same, bands = [], [], []
        for t in each_text(texts):
            found = shingles(t, size)
            numbers.append(len(found))
            same.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            bands.append(band_keys(found) if len(found) else None)
        return pa.StructArray.from_arrays(
            [pa.array(numbers, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["n_shingles", "same", "bands"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), measure(F.col(text).cast("string")).alias("f")).select("doc_id", "f.*")


def shingle_sets(docs: DataFrame, size: int, doc_id: str, text: str) -> DataFrame:
    @F.arrow_udf("binary")
    def collect(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t, size).tobytes() for t in each_text(texts)], pa.binary())

    return docs.select(F.col(doc_id).cast("long").alias("id"), collect(F.col(text).cast("string")).alias("set"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have 100 * intersection >= percent * union."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right, strict=True):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            both = np.concatenate([x, y])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    each = pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("set").alias("y")), "b")
    return each.where(similar("x", "y")).select("a", "b")


def sizes_fit(a: str, b: str, percent: int) -> str:
    """Length filter: sets whose sizes differ more can't be similar enough."""
    return f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})"


def prefix_pairs(unsettled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of unsettled classes (id, component_id) in different components that may be similar, missing none."""

    @F.arrow_udf("array<long>")
    def numbers(raw: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(s.as_buffer(), np.int64) for s in raw], pa.list_(pa.int64()))

    each = unsettled.join(sets, "id").dropDuplicates(["id"]).select("id", "component_id", (F.octet_length("set") / 8).cast("long").alias("n"), F.explode(numbers("set")).alias("e"))
    each = written(each, "unsettled")
    # A shingle of one component only links nothing new. It still takes its place in the order, rarest first.
    shared = each.groupBy("e").agg(F.count("*").alias("times"), (F.min("component_id") < F.max("component_id")).alias("links")).where("links")
    own = Window.partitionBy("id")
    placed = each.join(shared, "e").withColumn(
        "place", F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("times", "e")) - 1)
    front = placed.where(f"100 * (n - place) >= {percent} * n").select("e", "id", "component_id", "n", "place")
    return front.alias("x").join(front.alias("y"), F.expr(
        f"x.e = y.e and x.id < y.id and x.component_id <> y.component_id and {sizes_fit('x.n', 'y.n', percent)} "
        f"and {100 + percent} * least(x.n - x.place, y.n - y.place) >= {percent} * (x.n + y.n)",
    )).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id that links of similar documents reach, kept whether it is the own
    one. A text without words, or null, has no shingles and links with nothing. Rows of equal doc_id are
    one document to the links and each get a row; a null doc_id links with nothing and is kept.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    doc_id, text = "doc_id", "text"
    prints = written(fingerprints(docs, words, doc_id, text), "fingerprints")
    classes = prints.where("same is not null and doc_id is not null").groupBy("same").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands")).alias("c")).select("same", "c.*")
    placed = classes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.posexplode("bands").alias("band", "key"))
    sizes = placed.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    members = written(placed.join(sizes, ["band", "key"]), "buckets")

    small = members.where(F.col("size") <= SMALL_BUCKET)
    near = small.alias("x").join(small.alias("y"), F.expr(
        f"x.band = y.band and x.key = y.key and x.id < y.id and {sizes_fit('x.n', 'y.n', percent)}",
    )).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    large = members.where(F.col("size") > SMALL_BUCKET)
    central = large.join(large.groupBy("id").agg(F.sum("size").alias("weight")), "id").groupBy("band", "key").agg(
        F.max(F.struct("weight", -F.col("id"), F.col("id").alias("id"), F.col("n").alias("n"))).alias("c"))
    rays = large.join(central, ["band", "key"]).where(f"id <> c.id and {sizes_fit('n', 'c.n', percent)}").select(
        F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b"))
    pairs = written(near.union(rays).distinct(), "pairs")

    # With the ids broadcast where they are few enough, the texts stay where they are.
    wanted = bounded_broadcast(written(members.select(F.col("id").alias("_id")).distinct(), "wanted"))
    sets = written(shingle_sets(docs.join(wanted, F.col(doc_id) == F.col("_id"), "left_semi"), words, doc_id, text), "sets")
    links = written(confirmed(pairs, sets, percent), "links")
    found = components(links)

    inside = large.join(found, "id", "left").select("band", "key", "id", F.coalesce("component_id", "id").alias("component_id"))
    open_buckets = inside.groupBy("band", "key").agg(F.min("component_id").alias("lo"), F.max("component_id").alias("hi")).where("lo < hi")
    unsettled = inside.join(open_buckets, ["band", "key"], "left_semi").select("id", "component_id").distinct()
    late = written(confirmed(prefix_pairs(unsettled, sets, percent), sets, percent), "links")
    if not late.isEmpty():
        found = components(links.union(late))

    of_class = classes.select("same", "doc_id").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "same", F.coalesce("component_id", "doc_id").alias("component_id"))
    return prints.join(of_class, "same", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; exact repeats of its row go too.

    Different texts under one doc_id are different documents and come after all others in the order of ids.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("given"), F.col(text).alias("text"))
    texts = rows.groupBy(F.col("given").alias("shared")).agg(F.min(F.xxhash64("text")).alias("lo"), F.max(F.xxhash64("text")).alias("hi"))
    shared = bounded_broadcast(written(texts.where("shared is not null and lo < hi").select("shared"), "shared-ids"))
    own = F.xxhash64("given", "text").bitwiseOR(F.lit(1 << 62)).bitwiseAND(F.lit((1 << 63) - 1))
    keyed = rows.join(shared, F.col("given") == F.col("shared"), "left").select(
        "row", "text", F.when(F.col("shared").isNotNull(), own).otherwise(F.col("given").cast("long")).alias("key"))
    groups = written(near_duplicates(keyed, "key", "text"), "groups")
    dropped = bounded_broadcast(groups.where("not kept").select(F.col("doc_id").alias("dropped")).distinct())
    repeated = bounded_broadcast(
        groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("repeated")))
    rest = keyed.join(dropped, F.col("key") == F.col("dropped"), "left_anti")
    again = rest.join(repeated, F.col("key") == F.col("repeated"), "left_semi").dropDuplicates(["key"])
    return rest.join(repeated, F.col("key") == F.col("repeated"), "left_anti").unionByName(again).select("row.*")


def run_circulant_minhash(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % the same."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
