"""Prices at each supply chain step by staple, location and month, derived from the price chains."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricetrail.functions.places import IS_NATIONAL
from pricetrail.functions.series import align_origins, align_prices
from pricetrail.models.exclusions import is_excluded, with_exclusions
from pricetrail.settings import CHANGE_ONLY, FARMGATE, RETAIL, WHOLESALE
from pricetrail.staging.lines import filter_by_kind
from pricetrail.staging.series import explode_prices

PRICE_KEY = ["month", "geo_code", "staple"]
PRODUCT_LABEL_COLUMNS = ["farm_measure", "farm_name", "store_name"]


def store_prices(chains: DataFrame) -> DataFrame:
    """Return retail prices by month, location and staple."""
    return explode_prices(chains, RETAIL).select(*PRICE_KEY, "price")


def staple_prices(
    chains: DataFrame, geolocations: DataFrame, staples: DataFrame
) -> DataFrame:
    """Compare each retail price with the prior month, prior year and same-month national price."""
    national_series = f"first(if({IS_NATIONAL}, {RETAIL}, NULL)) IGNORE NULLS OVER (PARTITION BY staple)"
    enriched = (
        chains.selectExpr("*", f"{national_series} AS nation")
        .join(staples.select("staple", "category", "unit"), "staple")
        .join(geolocations.select("geo_code", "geolocation", "region_code"), "geo_code")
    )
    start = f"{RETAIL}.start"
    prices = explode_prices(
        enriched,
        RETAIL,
        geo_level=align_origins(RETAIL, start, "geo_level"),
        released_at=align_origins(RETAIL, start),
        price_month_ago=align_prices(RETAIL, f"{start} - 1"),
        price_year_ago=align_prices(RETAIL, f"{start} - 12"),
        national_price=align_prices("nation", start),
    )
    return prices.selectExpr(
        "month",
        "geo_code",
        "geolocation",
        "geo_level",
        "region_code",
        "staple",
        "category",
        "unit",
        "price",
        "released_at",
        "price_month_ago",
        "price_year_ago",
        "national_price",
        "price / price_month_ago - 1 AS change_month",
        "price / price_year_ago - 1 AS change_year",
        "price / national_price - 1 AS vs_national",
    )


def with_farm_commodity(chains: DataFrame, commodity_maps: DataFrame) -> DataFrame:
    """Add ``farmgate_commodity``, dropping chains that have no farmgate mapping."""
    farm_maps = filter_by_kind(commodity_maps, FARMGATE)
    return chains.join(
        farm_maps.selectExpr("staple", "commodity AS farmgate_commodity"), "staple"
    )


def farm_prices(
    chains: DataFrame, commodity_maps: DataFrame, share_exclusions: DataFrame
) -> DataFrame:
    """Return farmgate prices with exclusions applied.

    ``farmgate_equivalent`` is the farmgate price per unit of the retail product.
    """
    farm_chains = with_exclusions(
        with_farm_commodity(chains, commodity_maps), share_exclusions
    )
    included = _explode_prices_with_release(farm_chains, FARMGATE).where(
        f"NOT {is_excluded()}"
    )
    return included.selectExpr(
        *PRICE_KEY,
        "months_in_period",
        "farmgate_commodity",
        "price AS farmgate_price",
        "price / retail_yield AS farmgate_equivalent",
        "released_at AS farmgate_released_at",
    )


def wholesale_prices(chains: DataFrame) -> DataFrame:
    """Return wholesale prices by month, location and staple."""
    return _explode_prices_with_release(chains, WHOLESALE).selectExpr(
        *PRICE_KEY, "price AS wholesale_price", "released_at AS wholesale_released_at"
    )


def change_only_monthly(chains: DataFrame, commodity_maps: DataFrame) -> DataFrame:
    """Return national farmgate and retail prices for foods where only changes are comparable."""
    labels = filter_by_kind(commodity_maps, CHANGE_ONLY).select(
        "staple", *PRODUCT_LABEL_COLUMNS
    )
    aligned_retail = align_prices(RETAIL, f"{CHANGE_ONLY}.start")
    prices = explode_prices(
        chains.join(labels, "staple"), CHANGE_ONLY, store=aligned_retail
    )
    return prices.where("store IS NOT NULL").selectExpr(
        "month", "staple", "price AS farm", "store", *PRODUCT_LABEL_COLUMNS
    )


def _explode_prices_with_release(chains: DataFrame, step: str) -> DataFrame:
    return explode_prices(
        chains, step, released_at=align_origins(step, f"{step}.start")
    )
