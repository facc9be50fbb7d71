"""Parse the statistics office's CSV dialect: two quoted labels, then one unquoted cell per period.

A line looks like ``"....Hadrisk","SEBOBOKE, RED, 1 KG",41.20,..,43.05,.``
"""

from __future__ import annotations

from collections.abc import Callable

from pricetrail.settings import RETAIL

# Possessive quantifiers keep Java's regex engine from recursing, so lines can be any length.
_LABEL_PATTERN = r'"(?:[^"]++|"")*+"'
_NUMBER_PATTERN = r"-?+\d++(?:\.\d++)?+"

# Missing-value markers in the source data. Retail tables never use "...".
RETAIL_MISSING_MARKERS = (".", "..")
ALL_MISSING_MARKERS = (".", "..", "...")

# Column numbers are 1-based, and the first two columns are labels.
FIRST_CELL_COLUMN = 3


def column_names(header_line: str, limit: int = -1) -> str:
    """Split a header into names, labels first. With a ``limit``, the last entry holds the rest."""
    return f"""split(replace({header_line}, '"'), ',', {limit})"""


def extract_leading_labels(text: str, count: int) -> str:
    """Extract the ``count`` leading quoted labels verbatim; empty if there is no match."""
    return f"regexp_extract({text}, r'^{','.join([_LABEL_PATTERN] * count)}', 0)"


def unquote_label(label: str) -> str:
    """Strip a label's enclosing quotes and unescape doubled quotes."""
    return f"""replace(substr({label}, 2, length({label}) - 2), '""', '"')"""


def comma_count(text: str) -> str:
    """Count the commas in a string."""
    return f"(octet_length({text}) - octet_length(replace({text}, ',')))"


def is_number(cell: str) -> str:
    """Check whether a cell is a decimal number with no padding, plus sign or exponent."""
    return rf"(NOT startswith({cell}, '.') AND {cell} RLIKE r'^{_NUMBER_PATTERN}\z')"


def has_only_digits_and_dots(cells: str) -> str:
    """Check whether comma-separated cells contain only digits and dots, as nearly all do.

    Checking once per line avoids a regex match per cell, which costs more than parsing the cell.
    """
    return rf"({cells} RLIKE r'^[\d.,]*\z')"


def is_plain_number(cell: str) -> str:
    """Fast path of :func:`is_number` for digit-and-dot cells: allow at most one, interior, dot."""
    has_at_most_one_dot = f"substring_index({cell}, '.', 2) = {cell}"
    return f"({cell} >= '0' AND NOT endswith({cell}, '.') AND {has_at_most_one_dot})"


def is_missing_mark(cell: str, kind: str = "kind") -> str:
    """Check whether a cell is a valid missing-value marker for its table kind."""
    return f"if({kind} = '{RETAIL}', {cell} IN {RETAIL_MISSING_MARKERS}, {cell} IN {ALL_MISSING_MARKERS})"


def map_numbers(cells: str, result_expr: str, selected_cells: str | None = None) -> str:
    """Map each numeric ``cell``, at index ``nth``, to ``result_expr`` and other cells to null.

    Applies to all the comma-separated ``cells``, or to the subset in the ``selected_cells`` array.
    """
    cell_array = selected_cells or f"split({cells}, ',')"

    def build_transform(predicate: Callable[[str], str]) -> str:
        return f"transform({cell_array}, (cell, nth) -> if({predicate('cell')}, {result_expr}, NULL))"

    return f"if({has_only_digits_and_dots(cells)}, {build_transform(is_plain_number)}, {build_transform(is_number)})"


def parse_cell_values(
    cells: str, selected_cells: str | None = None, positive_only: bool = False
) -> str:
    """Parse comma-separated cells, or only ``selected_cells``, as doubles; null if non-numeric."""
    value = "double(cell)"
    positive_value = f"if(cell >= '1' OR {value} > 0, {value}, NULL)"
    return map_numbers(
        cells, positive_value if positive_only else value, selected_cells
    )


def all_cells_parseable(cells: str, kind: str = "kind") -> str:
    """Check whether every comma-separated cell is a number or a missing-value marker."""

    def build_regex_check(markers: tuple[str, ...]) -> str:
        markers_longest_first = (rf"\Q{marker}\E" for marker in reversed(markers))
        cell_pattern = f"(?>{_NUMBER_PATTERN}|{'|'.join(markers_longest_first)})"
        return rf"{cells} RLIKE r'^{cell_pattern}(?:,{cell_pattern})*+\z'"

    return f"if({kind} = '{RETAIL}', {build_regex_check(RETAIL_MISSING_MARKERS)}, {build_regex_check(ALL_MISSING_MARKERS)})"


def may_contain_nonpositive(cells: str) -> str:
    """Prefilter comma-separated cells for zero or negative values; may give false positives."""
    return f"({cells} LIKE '%-%' OR {cells} LIKE '0%' OR {cells} LIKE '%,0%')"
