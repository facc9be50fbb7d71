"""Represent a price series as a single struct, indexed by calendar month.

Array indexing replaces a self-join or a window over monthly rows, and shuffles move one row
instead of a hundred. A month without a price returns null, so lookups never skip over gaps.

A series is a struct of:

    start      the month number of the first entry
    prices     one nullable price per month; quarterly prices are in the quarter's first month
    origins    the release and geo level of each month's price, or one entry for all months
    counts     the number of cells with a price for each month; null if duplicates are impossible
"""

from __future__ import annotations

# Upper bound on series length, since years have four digits.
_MAX_MONTHS = 10_001 * 12


def new_series(start: str, prices: str, origin: str, counts: str = "NULL") -> str:
    """Build one line's series. ``origin`` is a struct of ``released_at`` and ``geo_level``."""
    return f"""struct(
        {start} AS start,
        {prices} AS prices,
        array({origin}) AS origins,
        cast({counts} AS array<bigint>) AS counts
    )"""


def price_at(series: str, month_no: str = "month_no") -> str:
    """Return the price for the given month, or null."""
    return f"get({series}.prices, {month_no} - {series}.start)"


def align_prices(series: str, start: str) -> str:
    """Shift the price array to begin at month ``start``, to align it with another series."""
    return _shift_array(f"{series}.prices", f"{series}.start - ({start})")


def align_origins(series: str, start: str, field: str = "released_at") -> str:
    """Align ``released_at`` or ``geo_level`` to ``start``. Unpriced months get arbitrary values."""
    repeated_value = f"array_repeat({series}.origins[0].{field}, size({series}.prices))"
    monthly_values = (
        f"if(size({series}.origins) = 1, {repeated_value}, {series}.origins.{field})"
    )
    return _shift_array(monthly_values, f"{series}.start - ({start})")


def month_number_range(one: str, other: str) -> str:
    """Return the sequence of month numbers spanning both series, one of which may be null."""
    ends = ", ".join(
        f"{series}.start + size({series}.prices)" for series in (one, other)
    )
    return f"sequence(least({one}.start, {other}.start), greatest({ends}) - 1)"


def last_price_offset(prices: str) -> str:
    """Return the offset of the last non-null price in an array, or null."""
    return (
        f"array_max(transform({prices}, (price, nth) -> if(price IS NULL, NULL, nth)))"
    )


def last_priced_month_number(series: str) -> str:
    """Return the month number of the last non-null price, or null."""
    return f"({series}.start + {last_price_offset(f'{series}.prices')})"


def overlay(one: str, other: str) -> str:
    """Merge two partial series. A month priced in both is ambiguous, so its price becomes null."""
    start = f"least({one}.start, {other}.start)"
    left_prices = align_prices(one, start)
    right_prices = align_prices(other, start)
    coalesced_prices = (
        f"zip_with({left_prices}, {right_prices}, (x, y) -> coalesce(x, y))"
    )
    aligned_counts = f"{_align_counts(one, start)}, {_align_counts(other, start)}"
    counts = f"zip_with({aligned_counts}, (x, y) -> coalesce(x + y, x, y))"
    same_origin = f"size({one}.origins) = 1 AND {one}.origins = {other}.origins"
    origin = f"if(price IS NULL, {_origin_at(other)}, {_origin_at(one)})"
    origins = f"zip_with({month_number_range(one, other)}, {left_prices}, (month_no, price) -> {origin})"
    return f"""struct(
        {start} AS start,
        zip_with({coalesced_prices}, {counts}, (price, count) -> if(count = 1, price, NULL)) AS prices,
        if({same_origin}, {one}.origins, {origins}) AS origins,
        {counts} AS counts
    )"""


def _shift_array(array: str, offset: str) -> str:
    """Prepend ``offset`` nulls to an array, or drop leading entries if ``offset`` is negative."""
    padded = f"concat(array_repeat(NULL, {offset}), {array})"
    return f"slice({padded}, 1 - least({offset}, 0), {_MAX_MONTHS})"


def _origin_at(series: str) -> str:
    """Return the month's origin, or the first if out of range, to keep the type non-nullable."""
    return f"coalesce(get({series}.origins, month_no - {series}.start), {series}.origins[0])"


def _align_counts(series: str, start: str) -> str:
    default_counts = f"transform({series}.prices, price -> if(price IS NULL, 0L, 1L))"
    return _shift_array(
        f"coalesce({series}.counts, {default_counts})", f"{series}.start - ({start})"
    )
