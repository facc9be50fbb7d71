"""Breakdown of each retail price into the farmer's share and the trader and retailer margins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricetrail.functions.periods import month_number_to_date
from pricetrail.functions.series import last_price_offset, align_origins, align_prices
from pricetrail.models.exclusions import is_excluded, with_exclusions
from pricetrail.models.staples import with_farm_commodity
from pricetrail.settings import FARMGATE, RETAIL, WHOLESALE
from pricetrail.staging.series import explode_months

_FARM_START_MONTH = f"{FARMGATE}.start"
_QUARTER_MONTHS = (
    _FARM_START_MONTH,
    f"{_FARM_START_MONTH} + 1",
    f"{_FARM_START_MONTH} + 2",
)

_MART_COLUMNS = [
    "month",
    "geo_code",
    "geolocation",
    "geo_level",
    "staple",
    "category",
    "unit",
    "months_in_period",
    "farmgate_commodity",
    "farmgate_price",
    "farmgate_equivalent",
    "retail_price",
    "farmer_share",
    "price_gap",
    "wholesale_price",
    "trader_cut",
    "store_cut",
    "farmgate_released_at",
    "retail_released_at",
    "wholesale_released_at",
    "is_latest",
]


def farmer_share_monthly(
    chains: DataFrame,
    geolocations: DataFrame,
    staples: DataFrame,
    commodity_maps: DataFrame,
    share_exclusions: DataFrame,
) -> DataFrame:
    """Build the share mart: :func:`farmer_shares` with location, staple and farm product labels."""
    enriched = (
        with_farm_commodity(chains, commodity_maps)
        .join(staples.select("staple", "category", "unit"), "staple")
        .join(geolocations.select("geo_code", "geolocation", "geo_level"), "geo_code")
    )
    return farmer_shares(enriched, share_exclusions)


def farmer_shares(chains: DataFrame, share_exclusions: DataFrame) -> DataFrame:
    """Compute the farmer's share for each non-excluded farmgate price with full retail coverage.

    Retail prices must cover the whole month or quarter. The wholesale price and the trader and
    retailer margins are null unless wholesale prices cover it too. ``is_latest`` flags the last row
    of each series. Values are not clipped or rounded.
    """
    covered_prices = f"zip_with({FARMGATE}.prices, store, (farm, store) -> if(store IS NULL, NULL, farm))"
    excluded = is_excluded(month_number_to_date(f"{_FARM_START_MONTH} + nth"))
    masked_chains = with_exclusions(chains, share_exclusions).selectExpr(
        "*",
        f"{_period_mean_prices(RETAIL)} AS store",
        f"transform({covered_prices}, (farm, nth) -> if({excluded}, NULL, farm)) AS farm",
        f"{last_price_offset('farm')} AS last_nth",
    )
    periods = explode_months(
        masked_chains,
        _FARM_START_MONTH,
        farmgate_price="farm",
        retail_price="store",
        wholesale_price=_period_mean_prices(WHOLESALE),
        farmgate_released_at=align_origins(FARMGATE, _FARM_START_MONTH),
        retail_released_at=_period_latest_releases(RETAIL),
        wholesale_release=_period_latest_releases(WHOLESALE),
    )
    shares = periods.selectExpr(
        "*",
        "farmgate_price / retail_yield AS farmgate_equivalent",
        "farmgate_equivalent / retail_price AS farmer_share",
        "retail_price - farmgate_equivalent AS price_gap",
        "wholesale_price - farmgate_equivalent AS trader_cut",
        "retail_price - wholesale_price AS store_cut",
        "if(wholesale_price IS NULL, NULL, wholesale_release) AS wholesale_released_at",
        # Use null-safe equality: "=" would let Spark infer a filter that recomputes all the arrays.
        "nth <=> last_nth AS is_latest",
    )
    available_cols = set(shares.columns)
    return shares.selectExpr(
        *(name for name in _MART_COLUMNS if name in available_cols)
    )


def _period_mean_prices(step: str) -> str:
    """Return SQL for a monthly series' mean per farmgate period, null if any month is missing."""
    first, second, third = (align_prices(step, start) for start in _QUARTER_MONTHS)
    subtotal = f"zip_with({first}, {second}, (x, y) -> x + y)"
    return f"if(months_in_period = 1, {first}, zip_with({subtotal}, {third}, (x, y) -> (x + y) / 3))"


def _period_latest_releases(step: str) -> str:
    """Return SQL for the latest release time of each period in :func:`_period_mean_prices`."""
    first, second, third = (align_origins(step, start) for start in _QUARTER_MONTHS)
    max_lambda = "(x, y) -> greatest(x, y)"
    latest = (
        f"zip_with(zip_with({first}, {second}, {max_lambda}), {third}, {max_lambda})"
    )
    return f"if(months_in_period = 1, {first}, {latest})"
