"""A persisted table of current retail prices, updated by incrementally merging new releases.

    prices/merge=ID/    series for the tables rewritten by one merge, with monthly values as arrays
    applied/            commit log of the release that each merge applied to each table

A merge rewrites only the tables that have a newer release, and commits by appending to
``applied``. A merge that fails before committing is not visible to readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by, struct

from pricetrail.releases.revisions import SERIES, released_series
from pricetrail.settings import RETAIL
from pricetrail.sources.storage import Location, read_parquet
from pricetrail.staging.catalog import SNAPSHOT_KEY
from pricetrail.staging.feed import Feed
from pricetrail.staging.series import explode_prices

_APPLIED_SCHEMA = "table_id string, released_at timestamp_ntz, merge_id string"
_SERIES_SCHEMA = """
    table_id string, place string, commodity string, merge_id string,
    stored struct<start: int, prices: array<double>, changed_at: array<timestamp_ntz>>"""


class CurrentPrices:
    """The current prices table stored in a folder. Concurrent merges are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._prices = Location(spark, folder) / "prices"
        self._applied = Location(spark, folder) / "applied"

    def applied(self) -> DataFrame:
        """Return the latest applied release and its ``merge_id`` for each table."""
        commits = read_parquet(self._spark, _APPLIED_SCHEMA, [self._applied])
        latest_commit = F.max(struct("released_at", "merge_id")).alias("last")
        return (
            commits.groupBy("table_id").agg(latest_commit).select("table_id", "last.*")
        )

    def read(self) -> DataFrame:
        """Return one row per price, with the release that last inserted or updated it."""
        series = self._series(self.applied())
        prices = explode_prices(series, "stored", changed_at="stored.changed_at")
        return prices.select(*SERIES, "month", "price", "changed_at")

    def merge(self, batch: Feed) -> None:
        """Merge each retail table's latest snapshot in the batch, if newer than the stored one.

        Prices in the snapshot are upserted, and prices missing from it are deleted.
        The merge is idempotent and ignores late-arriving older releases.
        """
        pending = Feed(self._due(batch.catalog), batch.lines)
        if pending.layouts.is_empty:
            return
        merge_id = uuid.uuid4().hex
        merged = _preserve_changed_at(
            released_series(pending.staged_lines), self._series(pending.layouts.rows)
        )
        merged = merged.withColumn("merge_id", lit(merge_id))
        merged.write.parquet(f"{self._prices}/merge={merge_id}")
        commits = pending.layouts.rows.select(
            *SNAPSHOT_KEY, lit(merge_id).alias("merge_id")
        )
        commits.write.mode("append").parquet(str(self._applied))

    def _due(self, catalog: DataFrame) -> DataFrame:
        """Return the catalog rows to apply, each with its table's current ``merge_id``."""
        latest_snapshot = max_by(struct(*catalog.columns), "released_at").alias(
            "snapshot"
        )
        latest_retail = (
            catalog.where(col("kind") == RETAIL)
            .groupBy("table_id")
            .agg(latest_snapshot)
        )
        applied = self.applied().withColumnRenamed("released_at", "applied_release")
        candidates = latest_retail.select("snapshot.*").join(
            applied, "table_id", "left"
        )
        return candidates.where(
            "applied_release IS NULL OR released_at > applied_release"
        )

    def _series(self, versions: DataFrame) -> DataFrame:
        """Read the series for the given (``table_id``, ``merge_id``) pairs from their partitions only."""
        join_keys = ["table_id", "merge_id"]
        # Safe to collect: there is one ID per merge() call, regardless of data volume.
        merge_ids = versions.agg(collect_set("merge_id")).first()[0]
        partition_paths = [self._prices / f"merge={merge_id}" for merge_id in merge_ids]
        stored = read_parquet(self._spark, _SERIES_SCHEMA, partition_paths)
        return stored.join(versions.select(*join_keys), join_keys, "semi")


def _preserve_changed_at(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming series, preserving the stored ``changed_at`` of unchanged prices."""
    stored_index = "nth + series.start - stored.start"
    timestamp_expr = f"if(get(stored.prices, {stored_index}) = price, get(stored.changed_at, {stored_index}), released_at)"
    changed_at_expr = (
        f"transform(series.prices, (price, nth) -> {timestamp_expr}) AS changed_at"
    )
    joined = incoming.join(stored, SERIES, "left")
    return joined.selectExpr(
        *SERIES, f"struct(series.start, series.prices, {changed_at_expr}) AS stored"
    )
