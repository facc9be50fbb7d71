"""Staging queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.settings import CPI
from pricetrail.sources.tables import Tables
from pricetrail.staging import catalog, panels
from pricetrail.staging.feed import Feed
from pricetrail.staging.lines import IS_MODELLED


def snapshot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return releases with an accepted download, each with its kind and rank within its table."""
    tables = Tables(spark, folder)
    return catalog.snapshot_catalog(
        tables["downloads"], tables["source_tables"]
    ).select(
        "table_id", "released_at", "kind", "snapshot_rank", "fetched_at", "header_line"
    )


def snapshot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return all snapshot cells in long format, regardless of header layout or label order."""
    return panels.snapshot_cells(Feed.of_downloads(Tables(spark, folder)))


def stage_retail_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the latest two snapshots of each retail table as a monthly panel."""
    return panels.retail_panel(_load_modelled_feed(spark, folder).staged_lines)


def stage_farmgate_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the latest two snapshots of each monthly or quarterly farmgate table."""
    return panels.farmgate_panel(_load_modelled_feed(spark, folder).staged_lines)


def stage_wholesale_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the latest two snapshots of each wholesale table as a monthly panel."""
    return panels.wholesale_panel(_load_modelled_feed(spark, folder).staged_lines)


def stage_cpi(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the latest consumer price index by group and month."""
    return panels.cpi_panel(_load_modelled_feed(spark, folder).latest_of_rare_kind(CPI))


def _load_modelled_feed(spark: SparkSession, folder: str) -> Feed:
    return Feed.of_downloads(Tables(spark, folder)).where(IS_MODELLED)
