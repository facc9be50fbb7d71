"""Invariants that the marts must satisfy for any input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from pricetrail.functions.periods import MONTHS_IN_YEAR
from pricetrail.models.staples import PRICE_KEY
from pricetrail.operators.compare import TOLERANCE
from pricetrail.plans.build import Build
from pricetrail.quality.rules import Rules, expect_condition, not_null, expect_unique


def mart_rules(build: Build) -> Rules:
    """Return the rules for the invariants that mart consumers rely on."""
    verdicts = build.marts()["food_verdicts"]
    return {
        "middle_then_positive": expect_condition(
            verdicts, ["staple"], col("middle_then") > 0
        ),
        "cpi_change_present": not_null(verdicts, ["staple"], "cpi_change"),
        "yearly_staple_unique": expect_unique(
            build.price_changes_yearly.select("staple"), "staple"
        ),
        "growth_staple_unique": expect_unique(
            build.growth_since_2018.select("staple"), "staple"
        ),
        "cuts_add_up": cuts_add_up(build.farmer_share_monthly),
        "band_sane": band_sane(
            build.seasonal_baseline, build.settings.min_season_years
        ),
        "ratios_average_one": ratios_average_one(build.seasonal_index),
    }


def cuts_add_up(shares: DataFrame) -> DataFrame:
    """Check that the trader and store cuts sum to the price gap."""
    sums_to_gap = expr("abs(trader_cut + store_cut - price_gap)") <= TOLERANCE
    return expect_condition(
        shares.where("wholesale_price IS NOT NULL"), PRICE_KEY, sums_to_gap
    )


def band_sane(baseline: DataFrame, min_years: int) -> DataFrame:
    """Check that each band is unique, ordered, in a valid month and based on enough years."""
    keys = ["staple", "calendar_month"]
    is_valid = (
        expr(
            "ratio_median BETWEEN ratio_low AND ratio_high AND calendar_month BETWEEN 1 AND 12"
        )
        & (col("years_used") >= min_years)
        & (count("*").over(Window.partitionBy(*keys)) == 1)
    )
    return expect_condition(baseline, keys, is_valid)


def ratios_average_one(seasonal_index: DataFrame) -> DataFrame:
    """Check that each staple and year in the index has twelve ratios with a mean of one."""
    keys = ["staple", "year"]
    is_balanced = (count("ratio") == MONTHS_IN_YEAR) & (
        F.abs(avg("ratio") - 1) <= TOLERANCE
    )
    yearly_df = seasonal_index.groupBy(*keys).agg(is_balanced.alias("balanced"))
    return expect_condition(yearly_df, keys, col("balanced"))
