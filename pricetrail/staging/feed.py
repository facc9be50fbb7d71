"""Source-independent access to snapshots and their lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from pricetrail.concurrency import computed_once
from pricetrail.operators.lookup import Lookup
from pricetrail.sources.tables import Tables
from pricetrail.staging.catalog import SNAPSHOT_KEY, snapshot_catalog
from pricetrail.staging.layout import with_layout
from pricetrail.staging.lines import filter_latest_snapshot, split_lines, stage_lines

# Salt buckets per snapshot for the streaming join, used when the catalog cannot be broadcast.
_STREAM_SALT_BUCKETS = 64


@dataclass(frozen=True)
class Feed:
    """A snapshot catalog and its raw lines, used as the input to every model.

    Attributes:
        catalog: One row per snapshot, with its kind, rank and header.
        lines: Raw lines, batch or streaming. May include duplicates and lines from responses that
            are not in the catalog.
        lines_of: Optional loader that returns the given snapshots' lines with the snapshot columns
            attached, for sources that can do so without joining the lines.
    """

    catalog: DataFrame
    lines: DataFrame
    lines_of: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def of_downloads(cls, tables: Tables) -> Feed:
        """Build a feed from all accepted downloads."""
        catalog = snapshot_catalog(tables["downloads"], tables["source_tables"])
        return cls(catalog, tables["snapshot_lines"])

    def where(self, condition: Column | str) -> Feed:
        """Filter to the snapshots whose catalog row matches the condition."""
        return replace(self, catalog=self.catalog.where(condition))

    def with_snapshot_column(self, name: str, expr: str) -> Feed:
        """Add a SQL column that is evaluated once per snapshot and propagated to split lines."""
        return replace(self, catalog=self.catalog.withColumn(name, F.expr(expr)))

    @computed_once
    def layouts(self) -> Lookup:
        """The catalog with parsed header layouts, computed on first use."""
        return Lookup.of(with_layout(self.catalog), timed_by="released_at")

    @computed_once
    def accepted_lines(self) -> DataFrame:
        """The snapshots' lines, each with its snapshot's layout."""
        if self.lines_of is not None:
            return self.lines_of(self.layouts.rows)
        lines = self.lines.where(self.layouts.time_span)
        if not lines.isStreaming or self.layouts.is_broadcast:
            return lines.join(self.layouts.for_join(), SNAPSHOT_KEY)
        # Salt the join key: stateful streams have no AQE to handle skew from large snapshots.
        salts = explode(sequence(lit(0), lit(_STREAM_SALT_BUCKETS - 1)))
        layouts = self.layouts.rows.withColumn("salt", salts).hint("merge")
        salted = lines.withColumn(
            "salt", pmod(F.hash("line_no"), lit(_STREAM_SALT_BUCKETS))
        )
        return salted.join(layouts, [*SNAPSHOT_KEY, "salt"]).drop("salt")

    @computed_once
    def split_lines(self) -> DataFrame:
        """Accepted lines split into labels and cells."""
        return split_lines(self.accepted_lines)

    @computed_once
    def staged_lines(self) -> DataFrame:
        """Split lines with normalized labels, ready to be joined and exploded."""
        return stage_lines(self.split_lines)

    def latest_of_rare_kind(self, kind: str) -> DataFrame:
        """Return the latest staged lines for a kind with few tables.

        The table IDs are collected and pushed down as a filter, so the scan skips other tables.
        """
        table_ids = (
            filter_latest_snapshot(self.layouts.rows, kind)
            .select("table_id")
            .toArrow()["table_id"]
            .to_pylist()
        )
        return filter_latest_snapshot(self.staged_lines, kind).where(
            col("table_id").isin(table_ids)
        )
