"""Snapshot catalog: validate downloads, classify them by kind and rank each table's releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from pricetrail.operators.coverage import with_match_flag
from pricetrail.settings import KINDS, RETAIL

SNAPSHOT_KEY = ["table_id", "released_at"]

# Expected header prefix of a valid response, unless overridden in source_tables.
RETAIL_HEADER_START = '"Geolocation","Commodity",'

# Unknown tables default to retail because the statistics office adds retail tables without notice.
ROUTED_KIND_SQL = f"if(kind IN {KINDS}, kind, '{RETAIL}') AS kind"


def validate_downloads(downloads: DataFrame, source_tables: DataFrame) -> DataFrame:
    """Add ``kind`` and an ``accepted`` flag, true if the header has the table's expected prefix.

    Snapshots are immutable, so an error page or the wrong table must never be accepted as one.
    """
    prefix = f"coalesce(header_start, '{RETAIL_HEADER_START}')"
    return downloads.join(source_tables, "table_id", "left").selectExpr(
        *downloads.columns,
        ROUTED_KIND_SQL,
        f"startswith(header_line, {prefix}) IS TRUE AS accepted",
    )


def refused_downloads(downloads: DataFrame, source_tables: DataFrame) -> DataFrame:
    """Return the downloads that failed header validation, each with a ``reason``.

    ``recovered`` is true if another download of the same release was accepted.
    """
    header = col("header_line")
    reason = (
        when(header.isNull() | (header == ""), "empty")
        .when(header.startswith('"'), "other_layout")
        .otherwise("not_a_table")
    )
    validated = validate_downloads(downloads, source_tables)
    rejected = validated.where("NOT accepted").withColumn("reason", reason)
    flagged = with_match_flag(
        rejected, validated.where("accepted"), SNAPSHOT_KEY, "recovered"
    )
    return flagged.select(
        "download_id", *SNAPSHOT_KEY, "fetched_at", "reason", "recovered"
    )


def snapshot_catalog(downloads: DataFrame, source_tables: DataFrame) -> DataFrame:
    """Return one ranked row per accepted release, using its earliest accepted download."""
    earliest = F.min(struct("fetched_at", "download_id", "header_line"))
    snapshots = (
        validate_downloads(downloads, source_tables)
        .where("accepted")
        .groupBy(*SNAPSHOT_KEY, "kind")
        .agg(earliest.alias("download"))
        .select(*SNAPSHOT_KEY, "kind", "download.fetched_at", "download.header_line")
    )
    return rank_releases(snapshots)


def rank_releases(snapshots: DataFrame) -> DataFrame:
    """Add each table's ``snapshot_rank`` (1 is latest) and the previous and next release times."""
    window = "OVER (PARTITION BY table_id ORDER BY released_at DESC)"
    return snapshots.selectExpr(
        "*",
        f"row_number() {window} AS snapshot_rank",
        f"lead(released_at) {window} AS previous_release",
        f"lag(released_at) {window} AS next_release",
    )
