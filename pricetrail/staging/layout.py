"""Parse snapshot headers to determine the label order and each cell's month.

Nearly all headers use the standard layout: consecutive years, each ending with an annual average.
This can be encoded by its first month, so each line carries three integers through a shuffle
instead of about a hundred column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricetrail.functions import periods
from pricetrail.functions.cells import FIRST_CELL_COLUMN, column_names, comma_count
from pricetrail.settings import CPI, FARMGATE

# Columns required by is_staged() and month_at().
CALENDAR_COLUMNS = ["first_month_no", "months_in_period", "year_width", "odd_month_nos"]


def period_names() -> str:
    """Return SQL for the names of a snapshot's period columns."""
    names = column_names("header_line")
    return f"slice({names}, {FIRST_CELL_COLUMN}, size({names}))"


def with_layout(catalog: DataFrame) -> DataFrame:
    """Replace ``header_line`` with layout columns, parsed once per snapshot rather than per line.

    Adds ``place_is_second``, the expected ``cell_count`` per line, ``first_month_no``,
    ``months_in_period`` and ``year_width`` (columns per year). Two more columns are null for
    standard headers: ``odd_month_nos`` holds each cell's month (null if not staged), and
    ``odd_offsets`` holds the cell offsets for each month, starting from the first.
    """
    period_labels = f"""CASE
        WHEN is_quarterly THEN array{periods.QUARTERLY_PERIOD_LABELS}
        WHEN kind = '{CPI}' THEN array{periods.INDEX_PERIOD_LABELS}
        ELSE array{periods.MONTHLY_PERIOD_LABELS}
    END"""
    parsed = catalog.selectExpr(
        "*",
        f"{column_names('header_line', limit=FIRST_CELL_COLUMN)} AS names",
        f"kind = '{FARMGATE}' AND get(names, 1) = 'Species' AS is_quarterly",
        f"if(is_quarterly, {periods.MONTHS_IN_QUARTER}, 1) AS months_in_period",
        f"{period_labels} AS year_names",
        "coalesce(get(names, 2), '') AS period_text",
        f"{_year_of('period_text')} AS first_year",
        f"{comma_count('header_line')} - 1 AS cell_count",
    )
    with_months = parsed.selectExpr(
        "*", f"if({_is_standard_layout()}, NULL, {_month_numbers()}) AS odd_month_nos"
    )
    first_month_no = f"coalesce(array_min(odd_month_nos), {periods.year_start_month_number('first_year')})"
    offsets_by_month = """transform(
        sequence(array_min(odd_month_nos), array_max(odd_month_nos)),
        month_no -> filter(sequence(0, cell_count - 1), nth -> odd_month_nos[nth] = month_no)
    )"""
    return with_months.selectExpr(
        *(name for name in catalog.columns if name != "header_line"),
        "get(names, 1) <=> 'Geolocation' AS place_is_second",
        "cell_count",
        f"{first_month_no} AS first_month_no",
        "months_in_period",
        "size(year_names) AS year_width",
        "odd_month_nos",
        f"{offsets_by_month} AS odd_offsets",
    )


def is_staged(offset: str = "nth") -> str:
    """Return SQL testing whether the cell at ``offset`` is for a period its table kind uses."""
    is_not_average = f"({offset} + 1) % year_width <> 0"
    return f"if(odd_month_nos IS NULL, {is_not_average}, get(odd_month_nos, {offset}) IS NOT NULL)"


def month_at(offset: str = "nth") -> str:
    """Return SQL for the starting month number of the staged cell at ``offset``."""
    standard_month = (
        f"first_month_no + int({offset} - {offset} DIV year_width) * months_in_period"
    )
    return f"if(odd_month_nos IS NULL, {standard_month}, get(odd_month_nos, {offset}))"


def _year_of(period: str) -> str:
    return rf"try_cast(regexp_extract({period}, r'^(\d\d\d\d) ') AS int)"


def _is_standard_layout() -> str:
    """Return SQL testing whether periods cover consecutive years. Only the last may be partial."""
    years = "sequence(first_year, least(first_year + cell_count DIV size(year_names), 9999))"
    columns = "concat(year, ' ', array_join(year_names, concat(',', year, ' ')), ',')"
    return f"startswith(array_join(transform({years}, year -> {columns}), ''), period_text || ',')"


def _month_numbers() -> str:
    """Return SQL mapping column names to months, or null for annual averages and unknown names."""
    position = "int(array_position(year_names, substr(name, length('YYYY ') + 1)))"
    month_no = f"{periods.year_start_month_number(_year_of('name'))} + ({position} - 1) * months_in_period"
    is_period = f"{position} NOT IN (0, size(year_names))"
    return (
        f"transform(split(period_text, ','), name -> if({is_period}, {month_no}, NULL))"
    )
