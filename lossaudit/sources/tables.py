"""Declared schemas of the support-desk extracts and their loader.

Every table is read with its declared schema so that a drifting extract
fails at scan time instead of silently changing types downstream. Scans
stay lazy: Catalyst prunes columns and pushes filters into the Parquet
reader for each query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, B, D, TS, I = (
    T.LongType(),
    T.StringType(),
    T.BooleanType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.IntegerType(),
)
M = T.DecimalType(18, 2)
R = T.DecimalType(12, 6)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "tickets": _schema(
        ("id", L), ("order_item_id", L), ("owner_id", L), ("product", S), ("category", S),
        ("status", S), ("type", S), ("subtype", S), ("source", S), ("cause", S),
        ("cause_comment", S), ("outcome", S), ("owner_team", S), ("created_dt", TS),
        ("resolve_dt", TS), ("compensation_sum", M), ("losses_sum", M), ("is_active", B),
    ),
    "ticket_versions": _schema(
        ("ticket_id", L), ("version_id", L), ("order_item_id", L), ("modified_by_id", L),
        ("modified_dt", TS), ("version_created_at", TS), ("created_dt", TS),
        ("compensation_date", TS), ("compensation_sum", M), ("losses_sum", M),
        ("provider_refund_sum", M), ("compensation_rate", R), ("losses_rate", R),
        ("provider_refund_rate", R), ("source", S), ("is_active", B),
    ),
    "payment_versions": _schema(
        ("payment_id", L), ("ticket_id", L), ("row_version_id", L), ("modified_by_id", L),
        ("modified_dt", TS), ("version_created_at", TS), ("compensation_type", S),
        ("payment_type", S), ("payment_method", S), ("payment_party_type", S),
        ("paid_currency", S), ("received_currency", S), ("paid_sum", M), ("received_sum", M),
        ("paid_currency_rate", R), ("received_currency_rate", R), ("is_active", B),
        ("is_dispute", B), ("is_business_decision", B),
    ),
    "amendment_versions": _schema(
        ("amendment_id", L), ("ticket_id", L), ("order_item_id", L), ("created_by_id", L),
        ("created_dt", TS), ("amount_buy", M), ("amount_sell", M), ("supplier_penalty", M),
        ("is_synced", B), ("is_row_deleted", B),
    ),
    "dispute_versions": _schema(
        ("dispute_id", L), ("generation", I), ("ticket_id", L), ("provider_id", L),
        ("modified_by_id", L), ("modified_dt", TS), ("version_created_at", TS), ("status", S),
        ("currency", S), ("amount", M), ("amount_rate", R), ("refunded_by", S),
        ("refunded_by_name", S), ("is_active", B),
    ),
    "bookings": _schema(
        ("item_id", L), ("order_id", L), ("hotel_id", L), ("country_name", S),
        ("supplier_code", S), ("contract_id", L), ("brand_name", S), ("booking_status", S),
        ("booking_source", S), ("level_2", S), ("level_3", S), ("cancellation_reason", S),
        ("created_at", TS), ("cancelled_at", TS), ("free_cancellation_before", TS),
        ("arrival_date", D), ("departure_date", D), ("legal_cell", S), ("external_id", S),
        ("partner_oid", S), ("currency_code", S), ("amount_sell", M), ("amount_buy", M),
        ("original_amount_sell", M), ("original_amount_buy", M), ("amount_sell_usd", M),
        ("parent_item_id", L), ("parent_link_deleted", B),
    ),
    "ticket_comments": _schema(
        ("comment_id", L), ("ticket_id", L), ("author_id", L), ("created_dt", TS),
        ("body", S), ("is_active", B),
    ),
    "mail_messages": _schema(
        ("mail_id", L), ("ticket_id", L), ("created_by_id", L), ("created_dt", TS),
        ("subject", S), ("to_emails", S),
    ),
    "review_exports": _schema(
        ("source_file", S), ("row_no", I), ("ticket_id", S), ("state_date", S),
        ("resolve_date", S), ("ticket_link", S), ("ticket_link_formula", S), ("log", S),
        ("com", S), ("comm", S), ("dop_check", S), ("min_weekly_change_counter", S),
    ),
    "complaint_rules": _schema(("id", L), ("type", S), ("subtype", S), ("source", S), ("cause", S), ("party", S)),
    "providers": _schema(("id", L), ("code", S), ("name", S), ("kind", S), ("supplier_type", S)),
    "agent_teams": _schema(("agent_id", L), ("system_name", S), ("team_name", S), ("team_start_at", TS)),
    "fx_rates": _schema(("actual_date", D), ("currency_from", S), ("currency_to", S), ("avg_rate", R)),
}

# Dimensions whose size is bounded by the calendar or the organisation, not by
# ticket volume: fx_rates is days x currency pairs, providers and agent_teams
# are fixed lists. Joins against them are broadcast behind a row-count check.
DIMENSIONS = ("providers", "agent_teams", "fx_rates")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the extracts of one folder (one perimeter's schema)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def of_tickets(self, tickets: DataFrame) -> Tables:
        """The same tables with the histories of these tickets only (column ticket_id), each scanned once and written.

        For jobs that measure a bounded set of tickets several times, such as one cohort per period.
        """
        ids = tickets.select("ticket_id").distinct().checkpoint(eager=True)
        out = Tables(self.spark, self.root)
        for name in ("payment_versions", "dispute_versions", "mail_messages"):
            out._cache[name] = self[name].join(ids, "ticket_id", "left_semi").select(*self[name].columns).checkpoint(eager=True)
        out._cache["tickets"] = self.tickets.join(ids, self.tickets["id"] == ids["ticket_id"], "left_semi").checkpoint(eager=True)
        items = out.tickets.select(F.col("order_item_id").alias("item_id")).distinct()
        out._cache["bookings"] = self.bookings.join(items, "item_id", "left_semi").select(*self.bookings.columns).checkpoint(eager=True)
        return out

    def before_edits_by(self, author: int) -> Tables:
        """The same tables without what this author entered in payments and amendments: what they found there."""
        out = Tables(self.spark, self.root)
        out._cache = {**self._cache, **{name: self[name].where(~F.col(by).eqNullSafe(F.lit(author))) for name, by in (
            ("payment_versions", "modified_by_id"), ("amendment_versions", "created_by_id"))}}
        return out
