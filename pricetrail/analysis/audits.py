"""Audit the exclusion list for unused entries and for prices that should be excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, median

from pricetrail.functions.amounts import exceeds_with_tolerance
from pricetrail.functions.places import IS_NATIONAL
from pricetrail.operators.coverage import with_match_flag

# A sustained farmer share this high is implausible in a real supply chain.
SUSPECT_MEDIAN_SHARE = 0.9

# A national price averages the regional prices, so it should not fall this far outside their range.
MAX_REGIONAL_PRICE_RATIO = 2.0

_SERIES_KEY = ["geo_code", "staple"]


def exclusion_audit(farm_prices: DataFrame, share_exclusions: DataFrame) -> DataFrame:
    """Return the count and date range of the farm prices removed by each distinct exclusion."""
    entry_count = count("*").alias("entries")
    exclusions = share_exclusions.groupBy(*_SERIES_KEY, "price_month").agg(entry_count)
    # Aggregate per month and per series, so both dated and undated exclusions have a row to join.
    removal_stats = (
        farm_prices.join(exclusions, _SERIES_KEY, "semi")
        .groupingSets([[*_SERIES_KEY, "month"], _SERIES_KEY], *_SERIES_KEY, "month")
        .agg(
            count("*").alias("removed_rows"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )
    join_condition = expr(
        "x.geo_code = r.geo_code AND x.staple = r.staple AND x.price_month <=> r.month"
    )
    audit_df = exclusions.alias("x").join(
        removal_stats.alias("r"), join_condition, "left"
    )
    return audit_df.selectExpr(
        "x.*", "coalesce(removed_rows, 0) AS removed_rows", "first_month", "last_month"
    )


def unit_mismatch_candidates(
    unfiltered_shares: DataFrame,
    share_exclusions: DataFrame,
    min_share: float = SUSPECT_MEDIAN_SHARE,
) -> DataFrame:
    """Find series whose median farmer share is high enough to suggest a unit mismatch."""
    series_stats = unfiltered_shares.groupBy(*_SERIES_KEY).agg(
        count("*").alias("periods"),
        count_if(expr(exceeds_with_tolerance("farmer_share", "1"))).alias(
            "periods_above_one"
        ),
        median("farmer_share").alias("median_share"),
    )
    candidates = series_stats.where(col("median_share") >= min_share)
    undated_exclusions = share_exclusions.where("price_month IS NULL")
    return with_match_flag(
        candidates, undated_exclusions, _SERIES_KEY, "already_excluded"
    )


def unsupported_national_prices(
    farm_prices: DataFrame, factor: float = MAX_REGIONAL_PRICE_RATIO
) -> DataFrame:
    """Find national farm prices outside the regional range by more than the given factor."""
    regional_filter = f"FILTER (WHERE NOT {IS_NATIONAL})"
    monthly_stats = farm_prices.groupBy("staple", "month").agg(
        expr(f"max(farmgate_price) FILTER (WHERE {IS_NATIONAL}) AS national_price"),
        expr(f"count(*) {regional_filter} AS regions"),
        expr(f"min(farmgate_price) {regional_filter} AS region_low"),
        expr(f"max(farmgate_price) {regional_filter} AS region_high"),
    )
    return monthly_stats.where(
        f"national_price > region_high * {factor}D OR national_price < region_low / {factor}D"
    )
