"""Inventory of landed releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from pricetrail.functions.cells import comma_count
from pricetrail.staging.catalog import SNAPSHOT_KEY
from pricetrail.staging.feed import Feed
from pricetrail.staging.lines import LINE_KEY


def release_inventory(feed: Feed) -> DataFrame:
    """Return each snapshot with its total, distinct and well-formed line counts and its column count."""
    feed = feed.with_snapshot_column(
        "column_count", f"{comma_count('header_line')} + 1"
    )
    aggregations = {
        "delivered_rows": F.sum("count"),
        "line_count": count("*"),
        "sound_lines": count_if("is_sound"),
    }
    line_counts = (
        feed.split_lines.groupBy(*LINE_KEY, F.expr("cells IS NOT NULL AS is_sound"))
        .count()
        .groupBy(*SNAPSHOT_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return feed.layouts.rows.join(line_counts, SNAPSHOT_KEY, "left").selectExpr(
        *SNAPSHOT_KEY,
        "kind",
        "snapshot_rank = 1 AS is_latest",
        *(f"coalesce({name}, 0) AS {name}" for name in aggregations),
        "column_count",
    )
