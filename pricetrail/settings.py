"""Build settings, and the codes and labels used by the statistics office."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

NATIONAL_CODE = "000000000"

# The kinds of table published by the statistics office.
RETAIL = "retail"
FARMGATE = "farmgate"
WHOLESALE = "wholesale"
CPI = "cpi"
KINDS = (RETAIL, FARMGATE, WHOLESALE, CPI)

# A farm product that differs from the store product, such as a live animal and a cut of meat.
CHANGE_ONLY = "change_only"

# The supply chain steps at which a staple can have a price.
STEPS = (RETAIL, FARMGATE, WHOLESALE, CHANGE_ONLY)

# Fixed dates keep reports over static input tables reproducible: the as-of date, and the cutoff
# from which downloads count as the newest releases.
REPORT_DAY = date(2026, 5, 15)
NEWEST_RELEASES_FROM = date(2026, 2, 1)


@dataclass(frozen=True)
class PriceIndex:
    """Labels for the consumer price index's single location and four groups."""

    place: str = "TAVELORA"
    all_goods: str = "0 - ALL GOODS"
    fuel: str = "4 - HOME ENERGY"
    transport: str = "7 - TRAVEL, FREIGHT"
    diesel: str = "7.2 - Diesel oil"

    @property
    def groups(self) -> tuple[str, ...]:
        return (self.all_goods, self.fuel, self.transport, self.diesel)


@dataclass(frozen=True)
class Settings:
    """Build parameters that analysts can tune without changing code.

    Attributes:
        base_year: The reference calendar year for comparisons ("then" in column names).
        verdict_margin: How far price gap growth must exceed inflation to be flagged as suspicious.
        move_threshold: The yearly change in a real farm price that counts as a rise or fall.
        min_season_years: Full years required to compute a calendar month's baseline range.
        stale_after_months: How far the latest priced month may lag before a freshness warning.
        as_of: The date treated as the current date.
        index: Labels used by the consumer price index.
    """

    base_year: int = 2018
    verdict_margin: float = 0.05
    move_threshold: float = 0.15
    min_season_years: int = 5
    stale_after_months: int = 3
    as_of: date = field(default_factory=date.today)
    index: PriceIndex = PriceIndex()
