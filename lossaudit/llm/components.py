"""Connected components of a table of links, by alternating large-star and small-star steps.

Both steps hang the neighbours of every vertex on the smallest one among them. They need joins and
pre-aggregated minima only, so a vertex with very many links is no group that one task must hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def _hung(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Links (u, v) with each neighbour v of u moved to the least of u's neighbours and itself."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = links.join(least, "u")
    if keep_larger:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").union(least.select("u", F.col("m").alias("v")))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component_id) of every id that has a link; component_id is the smallest id that links reach.

    Links of an id with itself or with null count for nothing; repeated links count once.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"{a} <> {b}")
    edges, before = written(edges.distinct(), "links"), None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hung(both, keep_larger=True).distinct()
        edges = written(_hung(large, keep_larger=False).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(roots.select("id", F.col("id").alias("component_id")))
