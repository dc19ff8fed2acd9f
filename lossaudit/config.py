"""Run parameters for every job.

All business literals (supplier codes, mailboxes, brand names, link hosts,
the reviewer's id) live here so that a deployment can replace them without
touching the operators. ``Config`` is frozen: derive a variant with
``dataclasses.replace(cfg, field=value)``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Config:
    # Audit period, inclusive dates.
    start: dt.date = dt.date(2024, 1, 1)
    end: dt.date = dt.date(2027, 1, 9)
    # The production audit always skips amendment checks for cross bookings.
    disable_amendment_checks: bool = True
    perimeter: str = "global"

    # Tolerances of the amendment range test and of the refund-over-sell rule.
    refund_over_pct: float = 0.05
    margin_tolerance: float = 0.10
    plain_tolerance: float = 0.05

    # Review queue thresholds in USD, both inclusive.
    review_upper: float = 500.0
    review_lower: float = -50.0

    # Ledger look-back, clock and recovery defaults.
    lookback_months: int = 24
    as_of: dt.date = dt.date(2027, 1, 9)
    default_recovery: float = 0.65
    grace_days: int = 14
    min_disputes: int = 30
    z: float = 1.96
    max_moe: float = 0.1

    # Review impact.
    reviewer_id: int = 104242
    weeks: int = 3
    gap: float = 2.0
    period: str = "2026_q2"
    prev_period: str = "2025_q2"

    # Payment types that are not cash: loyalty points and promo compensation.
    loyalty_types: tuple[str, ...] = ("Loyalty points", "Promo compensation")

    # Supplier and country lists of the booking type.
    cross_suppliers: tuple[str, ...] = ("GGA",)
    # Text in a provider's supplier type that marks cross bookings.
    cross_supplier_types: tuple[str, ...] = ("wholesale xch",)
    direct_suppliers: tuple[str, ...] = ("EXT", "REX")
    home_suppliers: tuple[str, ...] = ("EXT", "REX", "FFN", "FGV", "GFE", "GKZ", "KCF")
    home_countries: tuple[str, ...] = ("Russia", "Belarus", "Kazakhstan", "Armenia")

    # Brand to business unit, and the alias folded into the main brand.
    brand_units: tuple[tuple[str, str], ...] = (
        ("Tripnest", "B2C"),
        ("Roamly", "B2C"),
        ("Staybird", "B2A"),
        ("Guestora", "B2A"),
        ("Nightfall Travel", "B2A"),
        ("Corpora Trips", "CTM"),
    )
    brand_alias: tuple[tuple[str, str], ...] = (("Tripnest Pro", "Tripnest"),)
    # Brands whose end customer is a guest rather than a partner.
    guest_brands: tuple[str, ...] = ("Tripnest", "Roamly")

    # (brand, channel) -> label of the brand-channel report; anything else is 'Other'.
    brand_labels: tuple[tuple[str, str, str], ...] = (
        ("Tripnest", "api", "Tripnest API"),
        ("Tripnest", "retail", "Tripnest Retail"),
        ("Roamly", "api", "Roamly API"),
        ("Roamly", "retail", "Roamly Retail"),
        ("Staybird", "api", "Staybird API"),
        ("Staybird", "retail", "Staybird Retail"),
        ("Guestora", "api", "Guestora API"),
        ("Guestora", "retail", "Guestora Retail"),
    )

    # Metasearch engines: ordered (substring of level_3, engine name).
    metasearch_patterns: tuple[tuple[str, str], ...] = (
        ("pricepeek", "pricepeek"),
        ("Hound", "hotelhound"),
        ("tripscan", "tripscan"),
        ("roomradar", "roomradar"),
        ("staycompare", "staycompare"),
        ("fareowl", "fareowl"),
    )

    # Lower-case phrases in a bug report comment meaning "do not open a dispute".
    no_dispute_phrases: tuple[str, ...] = (
        "no claim to the supplier",
        "do not open a dispute",
        "no dispute needed",
        "our own mistake",
        "не выставлять претензию",
        "без претензии к поставщику",
        "ошибка на нашей стороне",
        "no dispute",
    )

    # Finance reconciliation mailboxes and the subjects of reconciliation mails.
    reconciliation_mailboxes: tuple[str, ...] = (
        "stop-payment@finance.example.test",
        "recon.desk@finance.example.org",
    )
    reconciliation_subjects: tuple[str, ...] = ("reconciliation", "do not pay hotel")

    # Partner contracts of the alternative-contract watch list.
    alternative_contracts: tuple[int, ...] = (9001, 9002, 9003, 9004)

    # Ticket link prefix of each perimeter.
    link_prefixes: tuple[tuple[str, str], ...] = (
        ("https://crm-ru.example.test/", "ru"),
        ("https://crm.example.test/", "global"),
    )

    # Review economics.
    bucket_edges: tuple[float, ...] = (
        (-1000.0, -100.0, 0.0) + tuple(float(x) for x in range(100, 1001, 100)) + (1500.0, 5000.0)
    )
    threshold_options: tuple[tuple[str, float, float], ...] = (
        ("opt1", 700.0, -30.0),
        ("opt2", 500.0, -0.01),
    )
    efficiency_limits: tuple[float, ...] = (500.0, 200.0)
    robust_k: int = 10
    robust_large: float = 500.0

    def prefix_for(self, perimeter: str) -> str:
        for prefix, name in self.link_prefixes:
            if name == perimeter:
                return prefix
        raise KeyError(perimeter)


DEFAULT = Config()


@dataclass(frozen=True)
class LedgerProfile:
    """Differences between the ledger variants (weekly, zero-loss, late-closed, research)."""

    name: str = "weekly"
    version_time: str = "modified_dt"
    counterparty_sources: tuple[str, ...] = ("TPP", "Hotel service", "Metasearch")
    keep_inactive_versions: bool = True
    grace_starts_new_state: bool = True
    pending_counts_as_change: bool = True
    payout_counts_as_change: bool = False
    complaint_attribution: bool = True
    whole_dollars: bool = False
    extra: dict = field(default_factory=dict)


WEEKLY = LedgerProfile()
ZERO_LOSS = LedgerProfile(name="zero_loss", payout_counts_as_change=True)
LATE_CLOSED = LedgerProfile(
    name="late_closed",
    version_time="version_created_at",
    counterparty_sources=("TPP", "Metasearch"),
    keep_inactive_versions=False,
    grace_starts_new_state=False,
    pending_counts_as_change=False,
    complaint_attribution=False,
    whole_dollars=True,
)
RESEARCH = LedgerProfile(name="research", complaint_attribution=True)
