"""Parse place labels, whose leading dots encode the geo level: nation, region or province."""

from __future__ import annotations

from pricetrail.settings import NATIONAL_CODE

NATION_INDENT = 0
REGION_INDENT = 2
PROVINCE_INDENT = 4

IS_NATIONAL = f"geo_code = '{NATIONAL_CODE}'"


def strip_indent(label: str) -> str:
    """Strip the leading dots from a label."""
    return f"trim(LEADING '.' FROM {label})"


def indent_width(label: str) -> str:
    """Count the leading dots in a label."""
    return f"(octet_length({label}) - octet_length({strip_indent(label)}))"


def indent_to_geo_level(indent: str) -> str:
    """Map an indent width to its geo level; null for an unrecognized width."""
    return f"""CASE {indent}
        WHEN {NATION_INDENT} THEN 'national'
        WHEN {REGION_INDENT} THEN 'region'
        WHEN {PROVINCE_INDENT} THEN 'province'
    END"""


def strip_footnote(label: str) -> str:
    """Strip a trailing footnote marker such as `` 1/`` and trim surrounding spaces."""
    return rf"trim(regexp_replace({label}, r'(?<!\s)\s++\d++/\z', ''))"
