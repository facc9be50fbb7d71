"""Entry points that run a single check, or the whole suite, on a folder of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricetrail.plans.build import Build, FullBuild
from pricetrail.quality import marts, prices, recompute, spot_checks, suite
from pricetrail.quality.rules import count_violations
from pricetrail.settings import REPORT_DAY, Settings
from pricetrail.sources.lookups import read_lookup
from pricetrail.sources.scratch import create_scratch_folder
from pricetrail.sources.tables import Tables


def snapshot_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return malformed lines and unparseable cells in the snapshots that a build reads."""
    return suite.snapshot_rejects(Build.over(spark, folder))


def check_tables_present(spark: SparkSession, folder: str) -> DataFrame:
    """Return expected source tables that are no longer populated, and unexpected new ones."""
    return suite.check_tables_present(Build.over(spark, folder))


def check_places_present(spark: SparkSession, folder: str) -> DataFrame:
    """Return official places that are missing from a retail table's latest snapshot."""
    return suite.check_places_present(Build.over(spark, folder))


def check_labels_mapped(spark: SparkSession, folder: str) -> DataFrame:
    """Return place labels that are unmapped or whose indentation matches no geographic level."""
    return suite.check_labels_mapped(Build.over(spark, folder))


def check_commodities_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Return mapped farmgate and wholesale commodities missing from the latest snapshots."""
    return suite.check_commodities_staged(Build.over(spark, folder))


def check_filled_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return retail releases with far fewer prices than the previous release."""
    return suite.check_filled_cells(Build.over(spark, folder))


def check_cpi_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return CPI groups that are missing, unexpected, misplaced or duplicated."""
    return suite.check_cpi_groups(Build.over(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return places and months for which a product has more than one price."""
    return suite.check_unique_keys(Build.over(spark, folder))


def check_positive_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return retail prices of zero or less."""
    return suite.check_positive_prices(Build.over(spark, folder))


def check_basket_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Return months in which a staple lacks a national retail price."""
    return suite.check_basket_complete(Build.over(spark, folder))


def warn_share_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return places and months in which the farmgate price exceeds the retail price."""
    return suite.warn_share_range(Build.over(spark, folder))


def warn_price_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Return national retail prices that more than doubled or halved."""
    return suite.warn_price_jumps(Build.over(spark, folder))


def warn_stale_month(
    spark: SparkSession, folder: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Report whether the source data is stale, which suggests that publishing has stopped."""
    build = Build.over(spark, folder)
    return prices.measure_staleness(
        build.lines, as_of, build.settings.stale_after_months
    )


def check_spot_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each manually verified value alongside the modelled one."""
    build = Build.over(spark, folder)
    return spot_checks.evaluate_spot_checks(
        build.lines, build.places, build.tables["spot_checks"]
    )


def check_mart_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that violate each mart invariant."""
    return count_violations(marts.mart_rules(FullBuild.over(spark, folder)))


def check_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Count the published values that differ from an independent recomputation."""
    return recompute.count_mismatches(FullBuild.over(spark, folder))


def quality_report(
    spark: SparkSession,
    folder: str,
    report_folder: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Return each check's severity and outcome, and write violations to ``report_folder/CHECK``."""
    build = FullBuild.over(spark, folder, Settings(as_of=as_of))
    return suite.run_checks(
        build, report_folder or create_scratch_folder(spark, "checks")
    ).to_frame(spark)
