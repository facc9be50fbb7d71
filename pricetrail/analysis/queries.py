"""Run audits, profiles and models on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.analysis import (
    audits,
    backtest,
    gaps,
    impact,
    lag_model,
    lineage,
    profiles,
    shapes,
)
from pricetrail.plans.build import Build, FullBuild
from pricetrail.settings import RETAIL
from pricetrail.sources.lookups import write_lookup
from pricetrail.sources.scratch import create_scratch_folder


def exclusion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the farm prices removed by each exclusion, to identify unused entries."""
    build = Build.over(spark, folder)
    farm_prices = build.without_exclusions().farm_prices
    return audits.exclusion_audit(farm_prices, build.tables["share_exclusions"])


def unit_mismatch_candidates(
    spark: SparkSession, folder: str, min_share: float = audits.SUSPECT_MEDIAN_SHARE
) -> DataFrame:
    """Find places and staples whose farm price is typically near or above the retail price."""
    build = Build.over(spark, folder)
    shares = build.without_exclusions().shares
    return audits.unit_mismatch_candidates(
        shares, build.tables["share_exclusions"], min_share
    )


def unsupported_national_prices(
    spark: SparkSession, folder: str, factor: float = audits.MAX_REGIONAL_PRICE_RATIO
) -> DataFrame:
    """Find national farm prices that fall far outside the range of regional prices."""
    return audits.unsupported_national_prices(
        Build.over(spark, folder).farm_prices, factor
    )


def exclusion_impact(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Report how the marts would change if the suspect farm prices were also excluded.

    Write the proposed ``share_exclusions.csv`` and the differing rows to the new folder ``store``.
    """
    build = FullBuild.over(spark, folder)
    store = store or create_scratch_folder(spark, "proposal")
    proposed_df = impact.proposed_exclusions(build)
    write_lookup(proposed_df, store, "share_exclusions")
    return impact.compare_marts(
        build, build.with_exclusions(proposed_df), f"{store}/differences"
    )


def share_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each share mart row to the table, release, line and column of its source cells."""
    return lineage.share_lineage(Build.over(spark, folder))


def profile_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the numeric columns of the share mart."""
    return profiles.profile(Build.over(spark, folder).shares)


def price_spread_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of year-over-year retail price changes across all staples and places."""
    return profiles.price_spread(Build.over(spark, folder).staple_prices)


def usual_range_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each staple's usual range, fitting on earlier years and evaluating on later ones."""
    build = Build.over(spark, folder)
    return backtest.usual_range_backtest(
        build.seasonal_index, build.settings.min_season_years
    )


def pass_through_lag_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate same-month and next-month farm-to-retail pass-through per place and staple."""
    return lag_model.pass_through_lag_model(Build.over(spark, folder).real_prices)


def season_shape_clusters(
    spark: SparkSession, folder: str, groups: int = shapes.GROUPS
) -> DataFrame:
    """Cluster staples by their seasonal price pattern."""
    return shapes.season_shape_clusters(
        Build.over(spark, folder).seasonal_baseline, groups
    )


def fill_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing retail prices within each place's series."""
    return gaps.fill_price_gaps(Build.over(spark, folder).chains(RETAIL))
