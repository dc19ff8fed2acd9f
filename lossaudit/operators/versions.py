"""Version histories: current state, per-day last state and ordered picks.

Latest-row picks are hash/sort aggregates of ``max(struct(order..., row))``:
Spark combines them map-side, so only one candidate per key and partition
crosses the shuffle, and a hot key costs one small buffer rather than one
huge sorted window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .joins import restrict_to


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    ``order`` entries compare left to right; a NULL sorts below any value.
    The remaining columns act as a final deterministic tie-break.
    """
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c) for c in cols],
    )
    out = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in cols])


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c) for c in cols],
    )
    out = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in cols])


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per key in ``order``, numbered from 1.

    Spark plans ``row_number() <= n`` as a WindowGroupLimit, which trims each
    key to ``n`` rows before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def current_payments(payment_versions: DataFrame) -> DataFrame:
    """Current state of every payment: its latest version by (modified_dt, row_version_id)."""
    return latest_by(payment_versions, ["payment_id"], ["modified_dt", "row_version_id"],
                     cols=[c for c in payment_versions.columns if c != "payment_id"])


def current_payments_of(payment_versions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Current state of the payments whose latest version lies on one of ``tickets`` (column ticket_id).

    Only the history of payments that were ever on such a ticket is aggregated.
    """
    touched = restrict_to(payment_versions, tickets, "ticket_id")
    return restrict_to(current_payments(restrict_to(payment_versions, touched, "payment_id")), tickets, "ticket_id")


def current_amendment(amendment_versions: DataFrame) -> DataFrame:
    """Latest undeleted amendment per ticket by (created_dt, amendment_id), with presence flags."""
    live = amendment_versions.filter(~F.coalesce(F.col("is_row_deleted"), F.lit(False)))
    cur = latest_by(live, ["ticket_id"], ["created_dt", "amendment_id"],
                    cols=["amendment_id", "order_item_id", "amount_buy", "amount_sell",
                          "supplier_penalty", "is_synced", "created_dt"])
    return cur.withColumn("has_penalty", F.col("supplier_penalty").isNotNull()).withColumn(
        "has_ora_buy", F.col("amount_buy").isNotNull())


def current_disputes(dispute_versions: DataFrame, generation: int | None = 1) -> DataFrame:
    """Current state of each (generation, dispute_id) by (modified_dt, version_created_at)."""
    dv = dispute_versions
    if generation is not None:
        dv = dv.filter(F.col("generation") == generation)
    return latest_by(dv, ["generation", "dispute_id"], ["modified_dt", "version_created_at"],
                     cols=["is_active", "ticket_id", "status", "amount", "amount_rate", "currency",
                           "refunded_by", "refunded_by_name", "provider_id", "modified_by_id"])
