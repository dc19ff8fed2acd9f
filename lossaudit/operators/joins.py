"""Join helpers: size-checked broadcast, semi-join restriction and as-of join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every executor. Beyond it the
# join falls back to a shuffled sort-merge join chosen by Catalyst / AQE.
BROADCAST_MAX_ROWS = 2_000_000


_SIZE_CHECKS: dict[tuple, bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, label: str = "") -> DataFrame:
    """Broadcast ``df`` only if it has at most ``max_rows`` rows.

    The count runs once per dimension (keyed by its input files and
    ``label``) and per session; fact tables must never be passed here.
    """
    key = (df.sparkSession.sparkContext.applicationId, label, tuple(sorted(df.inputFiles())), max_rows)
    small = _SIZE_CHECKS.get(key) if label else None
    if small is None:
        small = df.count() <= max_rows
        if label:
            _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df


def restrict_to(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Semi join: keep rows of ``df`` whose key appears in ``keys``."""
    cols = [on] if isinstance(on, str) else on
    return df.join(keys.select(*cols).distinct(), cols, "left_semi")


def same_keys(a: str, b: str, keys: list[str]) -> Column:
    """Join condition: aliases ``a`` and ``b`` agree in all keys, NULL with NULL too."""
    return reduce(lambda x, y: x & y, (F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keys))


def asof_dim_join(left: DataFrame, left_key: str, left_by: str, left_ts: str,
                  dim: DataFrame, dim_by: str, dim_ts: str, dim_cols: list[str],
                  tie: str | None = None) -> DataFrame:
    """Left backward as-of join of a fact table against an effective-dated dimension.

    Each left row (unique on ``left_key``) gets the dimension row of its
    ``left_by`` key with the latest ``dim_ts <= left_ts``; a start exactly at
    ``left_ts`` counts. The dimension is broadcast behind a size check, so
    the fan-out is bounded by the history length of one key, and the pick is
    a hash aggregate on the unique left key: a hot dimension key never lands
    in a single task. ``tie`` breaks equal starts (larger wins).
    """
    d = bounded_broadcast(dim.select(
        F.col(dim_by).alias("_by"), F.col(dim_ts).alias("_ts"),
        F.struct(F.col(dim_ts).alias("_ts"), (F.col(tie) if tie else F.lit(None)).alias("_tie"),
                 *[F.col(c) for c in dim_cols]).alias("_row"),
    ), label=f"asof-{dim_by}-{dim_ts}")
    cand = (left.select(F.col(left_key).alias("_lk"), F.col(left_by).alias("_lb"), F.col(left_ts).alias("_lt"))
            .join(d, (F.col("_lb") == F.col("_by")) & (F.col("_ts") <= F.col("_lt")), "inner")
            .groupBy("_lk").agg(F.max("_row").alias("_best")))
    out = left.join(cand, left[left_key] == cand["_lk"], "left")
    return out.select(*[left[c] for c in left.columns], *[F.col("_best")[c].alias(c) for c in dim_cols])
