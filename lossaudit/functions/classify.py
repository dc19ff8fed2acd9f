"""Labels the reports attach to tickets and bookings, as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import Config
from .text import contains_any

COUNTERPARTY_SOURCES = ("TPP", "Hotel service", "Metasearch")
CUSTOMER_SOURCES = ("Client", "Partner", "Guest")


def booking_type(legal_cell: Column, supplier: Column, country: Column, cfg: Config) -> Column:
    """r2r / r2i for items sold in 'ru', i2r / i2i for 'global'; NULL for any other cell.

    A NULL supplier or country makes its test unknown, which falls through to
    the next branch, as a SQL CASE does.
    """
    home_c = country.isin(*cfg.home_countries)
    ru = (F.when(supplier.isin(*cfg.cross_suppliers), "r2i")
          .when(supplier.isin(*cfg.direct_suppliers) & ~home_c, "r2i")
          .when(~supplier.isin(*cfg.home_suppliers), "r2i")
          .otherwise("r2r"))
    glob = (F.when(supplier.isin(*cfg.cross_suppliers), "i2r")
            .when(supplier.isin(*cfg.direct_suppliers) & home_c, "i2r")
            .when(supplier.isin(*cfg.home_suppliers), "i2r")
            .otherwise("i2i"))
    return F.when(legal_cell == "ru", ru).when(legal_cell == "global", glob)


def segment(supplier: Column, provider_kind: Column) -> Column:
    """EXSTRANET for a direct-contract supplier code, SWITCH for chains and switches, else TPP."""
    return (F.when(contains_any(supplier, ("ext", "rex"), ignore_case=True), "EXSTRANET")
            .when(provider_kind.isin("Chain", "Switch"), "SWITCH")
            .otherwise("TPP"))


def hotel_perimeter(country: Column, cfg: Config) -> Column:
    return F.when(country.isin(*cfg.home_countries), "ru").otherwise("global")


def fold_brand(brand: Column, cfg: Config) -> Column:
    out = brand
    for alias, main in cfg.brand_alias:
        out = F.when(brand == alias, F.lit(main)).otherwise(out)
    return out


def brand_unit(brand: Column, cfg: Config) -> Column:
    out = F.lit("unknown")
    for name, unit in reversed(cfg.brand_units):
        out = F.when(brand == name, F.lit(unit)).otherwise(out)
    return out


def business_unit(source: Column, seg: Column, brand: Column, cfg: Config, legacy: bool = False) -> Column:
    """Wholesaler / B2A / B2C / CTM / unknown / Consolidator."""
    wholesale = (source == "Hotel (Extr)") if legacy else (source.isin(*COUNTERPARTY_SOURCES) & (seg == "EXSTRANET"))
    return (F.when(wholesale, "Wholesaler")
            .when(source.isin(*CUSTOMER_SOURCES), brand_unit(fold_brand(brand, cfg), cfg))
            .otherwise("Consolidator"))


def ticket_link(ticket_id: Column, legal_cell: Column, cfg: Config) -> Column:
    """Link into the ticket system of the booking's perimeter; any other legal cell uses the run's own one."""
    prefix = F.lit(cfg.prefix_for(cfg.perimeter))
    for address, name in cfg.link_prefixes:
        prefix = F.when(legal_cell == name, F.lit(address)).otherwise(prefix)
    return F.concat(prefix, F.lit("tickets/"), ticket_id.cast("string"))


def sales_channel(booking_source: Column) -> Column:
    return F.when(booking_source.isNull(), F.lit(None).cast("string")).when(
        F.lower(booking_source).contains("api"), "api").otherwise("retail")


def brand_label(brand: Column, channel: Column, labels: Sequence[tuple[str, str, str]]) -> Column:
    out = F.lit("Other")
    for b, ch, label in reversed(labels):
        out = F.when((brand == b) & (channel == ch), F.lit(label)).otherwise(out)
    return out


def responsible_party(source: Column, supplier: Column, level_2: Column, level_3: Column, cfg: Config) -> Column:
    """Supplier code for TPP and Hotel service, the metasearch engine for Metasearch, else NULL."""
    engine = F.lit("other")
    for needle, name in reversed(cfg.metasearch_patterns):
        engine = F.when(level_3.contains(needle), F.lit(name)).otherwise(engine)
    meta = F.when(F.coalesce(level_2.contains("metasearch"), F.lit(False)), engine)
    out = (F.when(source.isin("TPP", "Hotel service"), supplier)
           .when(source == "Metasearch", meta))
    return F.lower(out)


def is_modification_team(team: Column) -> Column:
    return F.coalesce(contains_any(team, ("additional", "extra", "modi"), ignore_case=True), F.lit(False))


MODIFICATION_SUBTYPES = ("Rate discrepancy", "Payment discrepancy")
MODIFICATION_CAUSES = ("Incorrect booking data", "Autocancel", "API-integration", "Duplicate booking")


def modification_log_ok(team: Column, subtype: Column, source: Column, cause: Column) -> Column:
    return F.coalesce(
        is_modification_team(team) & subtype.isin(*MODIFICATION_SUBTYPES)
        & source.isin(*CUSTOMER_SOURCES) & cause.isin(*MODIFICATION_CAUSES),
        F.lit(False),
    )
