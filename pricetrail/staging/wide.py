"""Views of full snapshot lines, for inspecting the data as the statistics office published it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline_outer,
    sha2,
    sort_array,
    struct,
)

from pricetrail.functions.cells import (
    ALL_MISSING_MARKERS,
    FIRST_CELL_COLUMN,
    parse_cell_values,
    column_names,
)
from pricetrail.operators.lookup import Lookup
from pricetrail.sources.scratch import checkpointed
from pricetrail.staging.catalog import SNAPSHOT_KEY
from pricetrail.staging.feed import Feed
from pricetrail.staging.layout import period_names
from pricetrail.staging.lines import explode_cells

# Columns present in every wide row, regardless of header.
_FIXED_COLUMNS = (*SNAPSHOT_KEY, "labels", "cells")


def series_coverage(feed: Feed) -> DataFrame:
    """Aggregate counts, value sum and period range per snapshot, place and commodity."""
    grouped = explode_cells(_valid_lines(feed)).groupBy(
        *SNAPSHOT_KEY, "place", "commodity"
    )
    totals = grouped.agg(
        expr("count_if(nth = 0) AS line_count"),
        # A line still explodes to one empty row when its header has no periods.
        expr("count_if(nth < cell_count) AS cell_count"),
        expr("count(value) AS value_count"),
        expr("sum(value) AS value_sum"),
        expr("min(if(value IS NULL, NULL, nth)) AS first"),
        expr("max(if(value IS NULL, NULL, nth)) AS last"),
    )
    headers = feed.catalog.selectExpr(*SNAPSHOT_KEY, f"{period_names()} AS periods")
    return totals.join(Lookup.of(headers).for_join(), SNAPSHOT_KEY).selectExpr(
        "* EXCEPT (first, last, periods)",
        "periods[first] AS first_period",
        "periods[last] AS last_period",
    )


def wide_lines(feed: Feed) -> DataFrame:
    """Return one row per valid line, with its snapshot key and one column per header name.

    Headers are unioned by name, so columns missing from a snapshot are null. Label columns are
    strings. Period columns are numeric, with null for missing-value markers and other text.
    Duplicate names within a header (case-insensitive) are suffixed: ``NAME, 2`` and so on.

    Two more columns have a fixed schema: ``labels`` holds the place and commodity, and ``cells``
    holds each cell's ``period``, raw text (``cell``) and numeric ``value``.
    """
    headers = feed.catalog.withColumn("header_id", sha2("header_line", 256))
    columns = checkpointed(_header_columns(headers))
    keys = sort_array(collect_list(struct("offset", "key")))["key"].alias("keys")
    keyed_catalog = headers.join(columns.groupBy("header_id").agg(keys), "header_id")
    keyed_feed = replace(feed, catalog=keyed_catalog).with_snapshot_column(
        "periods", period_names()
    )

    labels = "if(place_is_second, array(commodity, place), array(place, commodity))"
    parsed = _valid_lines(keyed_feed).selectExpr(
        "*",
        "periods AS period",
        f"transform(split(cells, ','), x -> if(x IN {ALL_MISSING_MARKERS}, NULL, x)) AS cell",
        f"{parse_cell_values('cells')} AS value",
    )
    lines = parsed.selectExpr(
        *SNAPSHOT_KEY,
        "struct(place, commodity) AS labels",
        "slice(arrays_zip(period, cell, value), 1, cell_count) AS cells",
        f"map_from_arrays(keys, slice({labels} || cell, 1, size(keys))) AS texts",
        "map_from_arrays(keys, slice(array(NULL, NULL) || value, 1, size(keys))) AS numbers",
    )
    merged_columns = (
        columns.groupBy("key")
        .agg(F.max("offset"), F.max("name"), F.max("is_label"))
        .collect()
    )
    output_columns = (
        col("texts" if is_label else "numbers")[key].alias(name)
        for key, _, name, is_label in sorted(
            merged_columns, key=lambda column: column[1:]
        )
    )
    return lines.select(*SNAPSHOT_KEY, *output_columns, "labels", "cells")


def price_ranges(wide_df: DataFrame) -> DataFrame:
    """Aggregate :func:`wide_lines` output to the value count, min and max per snapshot and period.

    Includes the place and commodity of the line with the maximum value.
    """
    cells = wide_df.select(*SNAPSHOT_KEY, "labels", inline_outer("cells")).where(
        "value IS NOT NULL"
    )
    # The labels force a sort-based aggregate. A leading hash short-circuits most key comparisons.
    group_key = [*SNAPSHOT_KEY, "period"]
    ranges = cells.groupBy(F.hash(*group_key).alias("key_hash"), *group_key).agg(
        count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min(struct(0 - col("value"), "labels"))["labels"].alias("top"),
    )
    return ranges.selectExpr(
        "* EXCEPT (key_hash, top)",
        "top.place AS top_place",
        "top.commodity AS top_commodity",
    )


def _valid_lines(feed: Feed) -> DataFrame:
    return feed.split_lines.where("cells IS NOT NULL")


def _header_columns(headers: DataFrame) -> DataFrame:
    """Return each distinct header's columns, with a unique ``name`` and lowercase ``key`` in each."""
    names = f"posexplode({column_names('header_line')}) AS (offset, name)"
    exploded = (
        headers.select("header_id", "header_line")
        .distinct()
        .selectExpr("header_id", names)
    )
    occurrence = f"""row_number() OVER (PARTITION BY header_id, lower(name) ORDER BY offset)
        + int(lower(name) IN {("", *_FIXED_COLUMNS)})"""
    # Header names never contain commas, so a suffixed name cannot collide with another.
    numbered = exploded.withColumn(
        "name", expr(f"concat_ws(', ', name, nullif({occurrence}, 1))")
    )
    is_label = f"offset + 1 < {FIRST_CELL_COLUMN} AS is_label"
    return numbered.selectExpr("*", "lower(name) AS key", is_label)
