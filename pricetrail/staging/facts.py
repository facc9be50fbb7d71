"""Per-line summary statistics, so most checks can avoid parsing individual cells."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pricetrail.functions.cells import (
    all_cells_parseable,
    comma_count,
    is_missing_mark,
    is_number,
    map_numbers,
)
from pricetrail.functions.periods import MONTHS_IN_YEAR
from pricetrail.settings import RETAIL
from pricetrail.staging.layout import is_staged, month_at


def with_line_stats(lines: DataFrame) -> DataFrame:
    """Add summary columns to staged lines. Spark prunes any that a query does not use.

    - ``gives_rows``: at least one staged cell is a number or a missing-value marker.
    - ``gives_prices``: at least one staged cell is a number.
    - ``is_readable``: the line is valid and every cell is a number or a missing-value marker.
    - ``price_count`` and ``last_month_no``: a retail line's price count and latest priced month.

    Nearly all lines are parseable and have a standard header, so they take a fast path that avoids
    splitting: removing the annual averages leaves one cell per month, and every cell that does not
    start with a dot is a price.
    """
    is_retail = f"kind = '{RETAIL}'"
    year_pattern = f"((?:,[^,]*+){{{MONTHS_IN_YEAR}}}),[^,]*+"
    month_cells = f"regexp_replace(',' || cells, '{year_pattern}', '$1')"
    offsets = f"filter({map_numbers('cells', 'nth')}, nth -> {is_staged()})"
    parsed = lines.selectExpr(
        "*",
        f"{all_cells_parseable('cells')} IS TRUE AS readable",
        f"if({is_retail} AND readable AND odd_month_nos IS NULL, {month_cells}, NULL) AS month_cells",
        f"if({is_retail} AND month_cells IS NULL, {offsets}, NULL) AS priced_offsets",
    )
    price_count = comma_count("replace(month_cells, ',.')")
    months_to_last_price = comma_count("trim(TRAILING ',.' FROM month_cells)")
    last_month_from_cells = f"array_max(transform(priced_offsets, nth -> {month_at()}))"
    last_month_from_text = f"first_month_no + nullif({months_to_last_price}, 0) - 1"
    return parsed.selectExpr(
        "* EXCEPT (readable, month_cells, priced_offsets)",
        f"{_any_staged_cell(is_missing_mark, is_number)} AS gives_rows",
        f"{_any_staged_cell(is_number)} AS gives_prices",
        "readable AS is_readable",
        f"coalesce({price_count}, array_size(priced_offsets), 0) AS price_count",
        f"coalesce({last_month_from_text}, {last_month_from_cells}) AS last_month_no",
    )


def _any_staged_cell(*predicates: Callable[[str], str]) -> str:
    """Return SQL testing whether any staged cell matches any of the predicates.

    The first cell usually matches, which short-circuits the check without splitting the line.
    """

    def matches_any(cell: str) -> str:
        return f"({' OR '.join(predicate(cell) for predicate in predicates)})"

    first_matches = "odd_month_nos IS NULL AND " + matches_any(
        "substring_index(cells, ',', 1)"
    )
    staged_cells = f"filter(split(cells, ','), (cell, nth) -> {is_staged()})"
    return f"if({first_matches}, true, exists({staged_cells}, cell -> {matches_any('cell')}))"
