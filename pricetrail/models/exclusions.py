"""Manually maintained exclusions of farmgate prices from the farmer's share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricetrail.models.chains import SERIES_KEY


def with_exclusions(df: DataFrame, share_exclusions: DataFrame) -> DataFrame:
    """Add the exclusion columns used by :func:`is_excluded`, matched on staple and location."""
    exclusions = share_exclusions.groupBy(*SERIES_KEY).agg(
        expr("bool_or(price_month IS NULL) AS always_excluded"),
        expr("collect_set(price_month) AS excluded_months"),
    )
    # Chains are already partitioned by staple, so using it as the only join key avoids a reshuffle.
    entry = "struct(geo_code, struct(always_excluded, excluded_months))"
    by_place = expr(f"map_from_entries(collect_list({entry})) AS by_place")
    by_staple = exclusions.where("geo_code IS NOT NULL").groupBy("staple").agg(by_place)
    return df.join(by_staple, "staple", "left").selectExpr(
        "* EXCEPT (by_place)",
        "by_place[geo_code].always_excluded AS always_excluded",
        "by_place[geo_code].excluded_months AS excluded_months",
    )


def is_excluded(month: str = "month") -> str:
    """Return a SQL predicate for excluded months. An exclusion with no month matches all months."""
    return (
        f"coalesce(always_excluded OR array_contains(excluded_months, {month}), false)"
    )
