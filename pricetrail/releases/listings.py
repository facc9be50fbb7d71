"""Parse the statistics office's folder listings and identify the releases still to download."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, lit

from pricetrail.functions.periods import parse_iso_timestamp
from pricetrail.operators.coverage import with_match_flag
from pricetrail.settings import RETAIL
from pricetrail.staging.catalog import SNAPSHOT_KEY


def filter_tracked_releases(listings: DataFrame, source_tables: DataFrame) -> DataFrame:
    """Return the listing entries for releases of tracked tables. ``listings`` may be a stream.

    All retail tables are tracked. In other folders, a table is tracked only if ``source_tables``
    lists it under that folder's kind.
    """
    entries = listings.where("entry_type = 't'").selectExpr(
        "folder",
        r"regexp_replace(entry_id, r'\.px\z', '') AS table_id",
        f"{parse_iso_timestamp('updated')} AS released_at",
        "listed_at",
    )
    return (
        entries.dropna(subset=SNAPSHOT_KEY)
        .join(source_tables.select("table_id", "kind"), "table_id", "left")
        .where(col("folder").isin(lit(RETAIL), col("kind")))
        .drop("kind")
    )


def plan_downloads(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each release with its first and last listing times and a ``download`` or ``keep`` action."""
    releases = entries.groupBy(*SNAPSHOT_KEY).agg(
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
        countDistinct("listed_at").alias("polls"),
    )
    flagged = with_match_flag(releases, catalog, SNAPSHOT_KEY, "landed")
    return flagged.selectExpr(
        *releases.columns, "if(landed, 'keep', 'download') AS action"
    )
