"""Parse, normalize and explode snapshot lines.

A line has about a hundred cells, so labels are normalized, joined and filtered while the cells
are still a single string. Only the lines a query needs are exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricetrail.functions import cells, places
from pricetrail.functions.periods import month_number_to_date
from pricetrail.settings import CPI, FARMGATE, WHOLESALE
from pricetrail.staging.catalog import SNAPSHOT_KEY
from pricetrail.staging.layout import CALENDAR_COLUMNS, is_staged, month_at

LINE_KEY = [*SNAPSHOT_KEY, "line_no"]
RELEASE_ORDER_COLUMNS = ["snapshot_rank", "previous_release", "next_release"]

# A build reads the latest two snapshots of each table, or only the latest for CPI.
MODELLED_RANKS = 2
IS_MODELLED = f"snapshot_rank <= if(kind = '{CPI}', 1, {MODELLED_RANKS})"


def split_lines(lines: DataFrame) -> DataFrame:
    """Parse ``place``, ``commodity`` and ``cells`` from lines that have their layout columns.

    A valid line has two quoted labels followed by exactly one quote-free cell per period.
    Malformed lines get null ``cells`` and so produce no rows; their labels are unreliable.
    """
    # Slice by bytes so that Spark does not have to count characters in long lines.
    parsed = lines.selectExpr(
        "*",
        f"{cells.extract_leading_labels('line_text', 2)} AS labels",
        f"{cells.extract_leading_labels('labels', 1)} AS first_label",
        "substr(labels, length(first_label) + 2) AS second_label",
        "substr(binary(line_text), octet_length(labels) + 1) AS tail",
    )
    is_valid = f"""
        labels <> '' AND left(string(tail), 1) IN (',', '')
        AND {cells.comma_count("string(tail)")} = cell_count AND NOT contains(string(tail), '"')"""
    return parsed.selectExpr(
        "* EXCEPT (labels, first_label, second_label, tail)",
        f"{cells.unquote_label('if(place_is_second, second_label, first_label)')} AS place",
        f"{cells.unquote_label('if(place_is_second, first_label, second_label)')} AS commodity",
        f"if({is_valid}, string(substr(tail, 2)), NULL) AS cells",
    )


def stage_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Normalize the labels of split lines according to their table kind.

    Farmgate and wholesale tables are only used down to region level and have their own place
    spellings. ``geo_label`` is the join key for place lookups. Malformed lines are kept, with their
    raw text in ``unsound_text``, for reporting. ``extra_columns`` are additional SQL expressions.
    """
    with_names = lines.selectExpr(
        "*",
        f"kind IN ('{FARMGATE}', '{WHOLESALE}') AS is_regional",
        f"{places.strip_indent('place')} AS name",
        f"{places.indent_width('place')} AS indent",
    )
    staged_struct = f"""struct(
        if(kind = '{CPI}', place, name) AS geolocation,
        lower(if(is_regional, {places.strip_footnote("name")}, name)) AS geo_label,
        if(is_regional AND indent > 0, 'region', {places.indent_to_geo_level("indent")}) AS geo_level,
        if(months_in_period > 1, {places.strip_indent("commodity")}, commodity) AS commodity,
        cells,
        if(cells IS NULL, line_text, NULL) AS unsound_text
    )"""
    should_keep = (
        f"NOT is_regional OR indent <= {places.REGION_INDENT} OR cells IS NULL"
    )
    # A generator is evaluated once per line. A projection would be re-evaluated in later filters.
    generator = f"inline(if({should_keep}, array({staged_struct}), NULL))"
    layout_columns = [*RELEASE_ORDER_COLUMNS, *CALENDAR_COLUMNS, "odd_offsets"]
    return with_names.selectExpr(
        *LINE_KEY, "kind", *layout_columns, *extra_columns, generator
    )


def filter_by_kind(lines: DataFrame, *kinds: str) -> DataFrame:
    """Filter lines to the given table kinds."""
    return lines.where(f"kind IN ({', '.join(map(repr, kinds))})")


def filter_latest_snapshot(lines: DataFrame, *kinds: str) -> DataFrame:
    """Filter lines to the latest snapshot of each table of the given kinds."""
    return filter_by_kind(lines, *kinds).where("snapshot_rank = 1")


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Select the line key and the given columns, dropping duplicate deliveries.

    Shuffling by line also distributes a very large table evenly before it is exploded.
    """
    return lines.selectExpr(*dict.fromkeys([*LINE_KEY, *columns])).distinct()


def explode_cells(lines: DataFrame) -> DataFrame:
    """Explode to a row per ``cell`` with offset ``nth``, ``column_no``, ``is_number``, ``value``."""
    is_number = (
        f"if(is_plain, {cells.is_plain_number('cell')}, {cells.is_number('cell')})"
    )
    return (
        lines.selectExpr("*", f"{cells.has_only_digits_and_dots('cells')} AS is_plain")
        .selectExpr("*", "posexplode(split(cells, ',')) AS (nth, cell)")
        .selectExpr(
            "*",
            f"nth + {cells.FIRST_CELL_COLUMN} AS column_no",
            f"{is_number} AS is_number",
            "if(is_number, double(cell), NULL) AS value",
        )
    )


def staged_rows(lines: DataFrame, *columns: str) -> DataFrame:
    """Unpivot to ``columns``, ``month`` and ``price``. Missing-value markers become null prices."""
    deduplicated = deduplicate_lines(
        lines, *columns, "kind", *CALENDAR_COLUMNS, "cells"
    )
    return _explode_dated_prices(
        deduplicated, columns, f"is_number OR {cells.is_missing_mark('cell')}"
    )


def priced_rows(lines: DataFrame, *columns: str) -> DataFrame:
    """Unpivot to ``columns``, ``month`` and ``price``, keeping only numeric cells."""
    return _explode_dated_prices(
        deduplicate_lines(lines, *columns, *CALENDAR_COLUMNS, "cells"),
        columns,
        "is_number",
    )


def _explode_dated_prices(
    lines: DataFrame, columns: tuple[str, ...], condition: str
) -> DataFrame:
    filtered = explode_cells(lines).where(f"{is_staged()} AND ({condition})")
    return filtered.selectExpr(
        *columns, f"{month_number_to_date(month_at())} AS month", "value AS price"
    )
