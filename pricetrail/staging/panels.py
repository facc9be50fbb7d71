"""Long-format panels with one row per cell."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricetrail.operators.lookup import Lookup
from pricetrail.settings import CPI, FARMGATE, RETAIL, WHOLESALE
from pricetrail.staging.catalog import SNAPSHOT_KEY
from pricetrail.staging.feed import Feed
from pricetrail.staging.layout import period_names
from pricetrail.staging.lines import (
    LINE_KEY,
    explode_cells,
    filter_latest_snapshot,
    filter_by_kind,
    deduplicate_lines,
    priced_rows,
    staged_rows,
)

_RELEASE_COLUMNS = [*SNAPSHOT_KEY, "snapshot_rank"]
_REGIONAL_SERIES_COLUMNS = [
    *_RELEASE_COLUMNS,
    "geolocation",
    "geo_label",
    "geo_level",
    "commodity",
]


def snapshot_cells(feed: Feed) -> DataFrame:
    """Return each cell's raw text, its period from the header and its numeric value, if any."""
    label_columns = ["kind", "snapshot_rank", "place", "commodity"]
    headers = Lookup.of(
        feed.catalog.selectExpr(*SNAPSHOT_KEY, f"{period_names()} AS periods")
    )
    lines = deduplicate_lines(
        feed.split_lines.where("cell_count > 0"), *label_columns, "cells"
    )
    return explode_cells(lines.join(headers.for_join(), SNAPSHOT_KEY)).selectExpr(
        *LINE_KEY,
        "column_no",
        *label_columns,
        "periods[nth] AS period",
        "cell",
        "value",
    )


def retail_panel(lines: DataFrame) -> DataFrame:
    """Return monthly retail prices at national, regional and provincial level."""
    return staged_rows(
        filter_by_kind(lines, RETAIL),
        *_RELEASE_COLUMNS,
        "geolocation",
        "geo_level",
        "commodity",
    )


def farmgate_panel(lines: DataFrame) -> DataFrame:
    """Return monthly or quarterly farmgate prices at national and regional level."""
    panel = staged_rows(
        filter_by_kind(lines, FARMGATE), *_REGIONAL_SERIES_COLUMNS, "months_in_period"
    )
    return panel.select(*_REGIONAL_SERIES_COLUMNS, "month", "months_in_period", "price")


def wholesale_panel(lines: DataFrame) -> DataFrame:
    """Return monthly wholesale prices at national and regional level."""
    return staged_rows(filter_by_kind(lines, WHOLESALE), *_REGIONAL_SERIES_COLUMNS)


def cpi_panel(lines: DataFrame) -> DataFrame:
    """Return the latest consumer price index by group and month, omitting missing values."""
    panel = priced_rows(
        filter_latest_snapshot(lines, CPI), *SNAPSHOT_KEY, "geolocation", "commodity"
    )
    return panel.withColumnRenamed("price", "cpi")
