"""Build price series from staged lines and explode them into monthly rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricetrail.functions.cells import parse_cell_values
from pricetrail.functions.periods import month_number_to_date
from pricetrail.functions.series import new_series, overlay
from pricetrail.operators.folding import reduce_by_key
from pricetrail.staging.lines import LINE_KEY

# One cell per month for the standard layout: pad quarters with two blanks, drop annual averages.
_CELLS_BY_MONTH = """filter(
    split(if(months_in_period = 1, cells, replace(cells, ',', ',,,')), ','),
    (cell, nth) -> nth % (12 + months_in_period) < 12
)"""


def line_series(
    lines: DataFrame,
    *columns: str,
    line_key: Sequence[str] = LINE_KEY,
    positive_only: bool = False,
) -> DataFrame:
    """Return the given columns with each valid line's ``series`` and an identifying ``item_id``.

    With ``positive_only``, zero and negative values are not treated as prices.
    """
    origin = "struct(released_at, geo_level)"
    standard_series = new_series(
        start="first_month_no",
        prices=parse_cell_values("cells", _CELLS_BY_MONTH, positive_only),
        origin=origin,
    )
    irregular_series = new_series(
        start="first_month_no",
        prices="transform(odd_values, each -> if(size(each) = 1, each[0], NULL))",
        origin=origin,
        counts="transform(odd_values, each -> size(each))",
    )
    has_months = (
        "cells IS NOT NULL AND (odd_month_nos IS NULL OR odd_offsets IS NOT NULL)"
    )
    parsed = lines.where(has_months).selectExpr(
        "*", f"{_irregular_header_values(positive_only)} AS odd_values"
    )
    return parsed.selectExpr(
        *columns,
        f"struct({', '.join(line_key)}) AS item_id",
        f"if(odd_values IS NULL, {standard_series}, {irregular_series}) AS series",
    )


def _irregular_header_values(positive_only: bool) -> str:
    """Return SQL grouping values by month for headers that may reorder or repeat months."""
    values = parse_cell_values("cells", positive_only=positive_only)
    by_month = "transform(odd_offsets, each -> array_compact(transform(each, nth -> values[nth])))"
    # The single-element array binds the values to a lambda variable to avoid reparsing per month.
    return f"if(odd_offsets IS NULL, NULL, transform(array({values}), values -> {by_month})[0])"


def merge_series(parts: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Merge the series of :func:`line_series` rows that match on all their selected columns.

    A month priced by multiple lines gets a null price, even if the values are equal. Duplicate
    deliveries of the same line count once.
    """
    return reduce_by_key(parts, "series", overlay, partition_by)


def explode_months(df: DataFrame, start: str, **arrays: str) -> DataFrame:
    """Explode aligned arrays to one row per ``month`` in which the first array is non-null.

    The arrays are SQL expressions that all begin at month number ``start``. They are evaluated
    once per input row, which minimizes the work per month.
    """
    first_name, *other_names = arrays
    with_arrays = df.selectExpr(
        "*",
        f"{month_number_to_date(start)} AS _first",
        *(f"{sql} AS _{name}" for name, sql in arrays.items()),
    )
    # With a non-outer explode, Spark would infer a filter that evaluates the array a second time.
    exploded = with_arrays.selectExpr(
        "*", f"posexplode_outer(_{first_name}) AS (nth, {first_name})"
    )
    return exploded.where(f"{first_name} IS NOT NULL").selectExpr(
        "*",
        "add_months(_first, nth) AS month",
        *(f"get(_{name}, nth) AS {name}" for name in other_names),
    )


def explode_prices(df: DataFrame, series: str, **arrays: str) -> DataFrame:
    """Explode a series and aligned arrays to one row per ``price``. See :func:`explode_months`."""
    return explode_months(df, f"{series}.start", price=f"{series}.prices", **arrays)


def explode_ambiguous_months(df: DataFrame, series: str) -> DataFrame:
    """Explode to one row per ``month`` priced more than once, with the count as ``row_count``."""
    month_counts = explode_months(df, f"{series}.start", row_count=f"{series}.counts")
    return month_counts.where("row_count > 1")
