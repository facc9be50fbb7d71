"""Period labels, release timestamps and month arithmetic.

A ``month`` is the date of its first day. A ``month_no`` counts months since January 1970.
"""

from __future__ import annotations

# English month names, as spelled in the source headers.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Suffixes that follow the year in column names. The last one is the annual average.
MONTHLY_PERIOD_LABELS = (*MONTH_NAMES, "Annual")
QUARTERLY_PERIOD_LABELS = ("Quarter 1", "Quarter 2", "Quarter 3", "Quarter 4", "Annual")
INDEX_PERIOD_LABELS = (*(name[:3] for name in MONTH_NAMES), "Ave")

MONTHS_IN_QUARTER = 3
MONTHS_IN_YEAR = 12

_EPOCH_YEAR = 1970


def year_start_month_number(year: str) -> str:
    """Return the month number of January in the given year."""
    return f"(({year} - {_EPOCH_YEAR}) * {MONTHS_IN_YEAR})"


def month_number(date: str) -> str:
    """Convert a date to its month number, for month differences and array indexing."""
    return f"({year_start_month_number(f'year({date})')} + month({date}) - 1)"


def month_number_to_date(month_no: str = "month_no") -> str:
    """Convert a month number to the first day of that month."""
    return f"add_months(DATE '{_EPOCH_YEAR}-01-01', {month_no})"


def period_label(month: str, months_in_period: str) -> str:
    """Format a period label: ``January 2026``, or ``October–December 2025``."""
    first_month, last_month = (
        f"element_at(array{MONTH_NAMES}, month({date}))"
        for date in (month, f"add_months({month}, {months_in_period} - 1)")
    )
    return f"{first_month} || if({months_in_period} = 1, '', '–' || {last_month}) || ' ' || year({month})"


def format_release_timestamp(released_at: str) -> str:
    """Format a release timestamp for file names, independent of the session time zone.

    The format is ``20260106T090217``, or ``20260106T090217.25`` with fractional seconds.
    """
    return f"translate(string({released_at}), ' -:', 'T')"


def parse_release_timestamp(text: str) -> str:
    """Parse the output of :func:`format_release_timestamp`; null for any other text."""
    pattern = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d{0,5}[1-9])?)\z"
    iso_text = f"regexp_replace({text}, r'{pattern}', '$1-$2-$3T$4:$5:$6')"
    return f"if({text} RLIKE r'{pattern}', try_cast({iso_text} AS timestamp_ntz), NULL)"


def parse_iso_timestamp(text: str) -> str:
    """Parse a valid timestamp in the exact form ``2026-01-06T09:02:17``; null otherwise."""
    pattern = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
    return f"if({text} RLIKE r'{pattern}', try_cast({text} AS timestamp_ntz), NULL)"
