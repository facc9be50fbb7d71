"""Seasonality of each staple, estimated from its national retail prices.

Each staple's full series is stored in one row, so years and calendar months are slices of a single
array and no row sort or shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricetrail.functions.periods import year_start_month_number, month_number_to_date
from pricetrail.functions.series import last_priced_month_number, price_at
from pricetrail.settings import RETAIL


def usual_band(ratios: str) -> str:
    """Return SQL for a struct of the ``low``, ``median`` and ``high`` of a sorted array of ratios.

    The single lowest and highest values are trimmed so one outlier year does not widen the band.
    """
    count = f"size({ratios})"
    middle_sum = (
        f"get({ratios}, int(({count} - 1) DIV 2)) + get({ratios}, int({count} DIV 2))"
    )
    return f"""struct(
        get({ratios}, 1) AS low, ({middle_sum}) / 2 AS median, get({ratios}, {count} - 2) AS high
    )"""


def seasonal_index(national_chains: DataFrame) -> DataFrame:
    """Divide each price by its annual mean, for complete years before the staple's latest year."""
    years = _with_full_years(national_chains).selectExpr(
        "staple", "inline_outer(full_years)"
    )
    months = years.selectExpr("*", "posexplode(prices) AS (nth, price)")
    return months.selectExpr(
        "staple", "year", "nth + 1 AS calendar_month", "price", "price / mean AS ratio"
    )


def seasonal_baseline(
    national_chains: DataFrame, staples: DataFrame, min_years: int
) -> DataFrame:
    """Build the seasonal mart: each calendar month's typical range at the current price level.

    The price level is the mean of the 12 months before the latest month, so the price being
    evaluated does not affect its own range. It is null if any of those months is missing.
    """
    ratios = "sort_array(transform(full_years, year -> year.prices[nth] / year.mean))"
    ratios_by_month = f"transform(sequence(0, 11), nth -> {ratios})"
    bands = f"transform({ratios_by_month}, ratios -> {usual_band('ratios')})"
    enriched = national_chains.join(staples.select("staple", "unit"), "staple")
    with_bands = _with_full_years(enriched).selectExpr(
        "*",
        "bigint(size(full_years)) AS years_used",
        f"if(years_used >= {min_years}, {bands}, NULL) AS bands",
        "array_max(bands.median) - array_min(bands.median) AS swing",
        f"{_annual_mean(_twelve_month_prices('latest_no - 12'))} AS price_level",
    )
    months = with_bands.selectExpr(
        "*", "posexplode_outer(bands) AS (nth, band)"
    ).selectExpr(
        "*",
        "latest_no - pmod(latest_no - nth, 12) AS recent_no",
        f"{price_at(RETAIL, 'recent_no')} AS recent_price",
    )
    return months.where("band IS NOT NULL").selectExpr(
        "staple",
        "nth + 1 AS calendar_month",
        "years_used",
        "band.low AS ratio_low",
        "band.median AS ratio_median",
        "band.high AS ratio_high",
        "swing",
        "price_level",
        "band.low * price_level AS usual_low",
        "band.median * price_level AS usual_median",
        "band.high * price_level AS usual_high",
        f"{month_number_to_date('latest_no')} AS latest_month",
        f"if(recent_price IS NULL, NULL, {month_number_to_date('recent_no')}) AS recent_month",
        "recent_price",
        "if(recent_price IS NULL, NULL, unit) AS unit",
    )


def _with_full_years(national_chains: DataFrame) -> DataFrame:
    """Add the latest priced month number and an array of earlier years that have all 12 prices."""
    years = f"sequence(year({month_number_to_date(f'{RETAIL}.start')}), latest_year)"
    prices = _twelve_month_prices(year_start_month_number("year"))
    by_year = f"transform({years}, year -> struct(year, {prices} AS prices))"
    with_means = f"transform({by_year}, x -> struct(x.year, x.prices, {_annual_mean('x.prices')} AS mean))"
    with_latest = national_chains.selectExpr(
        "*",
        f"{last_priced_month_number(RETAIL)} AS latest_no",
        f"year({month_number_to_date('latest_no')}) AS latest_year",
    )
    is_eligible = "x.mean IS NOT NULL AND x.year < latest_year"
    return with_latest.selectExpr(
        "*", f"filter({with_means}, x -> {is_eligible}) AS full_years"
    )


def _twelve_month_prices(first_month_no: str) -> str:
    months = f"sequence({first_month_no}, {first_month_no} + 11)"
    return f"transform({months}, month_no -> {price_at(RETAIL)})"


def _annual_mean(monthly_prices: str) -> str:
    """Return SQL for the mean of 12 monthly prices, which is null if any price is null."""
    return f"aggregate({monthly_prices}, 0D, (total, price) -> total + price) / 12"
