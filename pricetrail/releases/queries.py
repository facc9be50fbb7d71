"""Release and revision queries over a folder of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from pricetrail.concurrency import run_concurrently
from pricetrail.plans.build import Build
from pricetrail.releases import inventory, listings, verdicts
from pricetrail.releases.current import CurrentPrices
from pricetrail.settings import NEWEST_RELEASES_FROM
from pricetrail.sources.scratch import create_scratch_folder
from pricetrail.sources.tables import Tables, is_fetched_before
from pricetrail.staging import catalog
from pricetrail.staging.feed import Feed

# The dates on which a new batch of releases begins.
BATCH_STARTS = (date(2026, 1, 1), NEWEST_RELEASES_FROM)


def plan_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the releases listed by the statistics office, flagging those still to download."""
    tables = Tables(spark, folder)
    return listings.plan_downloads(
        listings.filter_tracked_releases(tables["listings"], tables["source_tables"]),
        catalog.snapshot_catalog(tables["downloads"], tables["source_tables"]),
    )


def refused_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return responses that did not contain the requested table, and whether a retry succeeded."""
    tables = Tables(spark, folder)
    return catalog.refused_downloads(tables["downloads"], tables["source_tables"])


def release_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return every landed release with its size, flagging the latest for each table."""
    return inventory.release_inventory(_load_feed(spark, folder))


def merge_current_prices(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    batch_starts: Sequence[date] = BATCH_STARTS,
) -> DataFrame:
    """Merge releases into the current prices table in batches by fetch date, and return the table."""
    feed = _load_feed(spark, folder)
    prices = CurrentPrices(
        spark, store or create_scratch_folder(spark, "current-prices")
    )
    for start, end in pairwise([date.min, *batch_starts, date.max]):
        prices.merge(feed.where(is_fetched_before(end) & ~is_fetched_before(start)))
    return prices.read()


def verdict_changes(
    spark: SparkSession, folder: str, newest_from: date = NEWEST_RELEASES_FROM
) -> DataFrame:
    """Compare the verdicts with and without the downloads fetched since ``newest_from``."""
    tables = Tables(spark, folder)
    before = Build(tables.fetched_before(newest_from))
    after = Build(tables)
    verdict_marts = run_concurrently(
        spark,
        {"before": lambda: before.food_verdicts, "after": lambda: after.food_verdicts},
    )
    return verdicts.verdict_changes(**verdict_marts)


def _load_feed(spark: SparkSession, folder: str) -> Feed:
    return Feed.of_downloads(Tables(spark, folder))
