"""Relative changes, rounding and comparisons for reported figures. Rounding is half to even."""

from __future__ import annotations

from collections.abc import Sequence

_COMPARISON_DECIMALS = 12


def relative_change(current: str, previous: str) -> str:
    """Return the relative change from ``previous`` to ``current``; null if ``previous`` is zero."""
    return f"(try_divide({current}, {previous}) - 1)"


def round_to_int(value: str) -> str:
    """Round to the nearest integer."""
    return f"try_cast(rint({value}) AS bigint)"


def round_to_percent(fraction: str) -> str:
    """Convert a fraction to the nearest integer percentage."""
    return round_to_int(f"({fraction}) * 100")


def exceeds_with_tolerance(value: str, threshold: str) -> str:
    """Check whether a value exceeds a threshold by more than floating-point noise.

    Decimal rounding is slow, so it only runs for values that pass the unrounded comparison.
    """
    rounded_comparison = f"round({value}, {_COMPARISON_DECIMALS}) > round({threshold}, {_COMPARISON_DECIMALS})"
    return f"({value} > {threshold} AND {rounded_comparison})"


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return f"(abs({value}) < double('infinity'))"


def clip(value: str, lower: str, upper: str = "double('infinity')") -> str:
    """Clip a value to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return f"if(({value}) IS NULL, NULL, least(greatest({value}, {lower}), {upper}))"


def comparison_label(
    value: str, reference: str, *, above: str, equal: str, below: str
) -> str:
    """Label a value as above, equal to or below a reference; null if either is null."""
    return f"""CASE
        WHEN {value} > {reference} THEN '{above}'
        WHEN {value} < {reference} THEN '{below}'
        WHEN {value} = {reference} THEN '{equal}'
    END"""


def largest_remainder(parts: Sequence[str], total: str, decimals: int) -> list[str]:
    """Round ``parts`` to integers that sum to the integer ``total``.

    Each part is floored, then those with the largest remainders are incremented until the total is
    reached. Remainders are compared to ``decimals`` places, with ties broken by order in ``parts``.
    """
    floors = [f"double(floor({part}))" for part in parts]
    remainders = [
        f"rint(({part} - {floor}) * 1e{decimals})" for part, floor in zip(parts, floors)
    ]
    shortfall = f"{total} - ({' + '.join(floors)})"

    def round_part(index: int) -> str:
        preceding = [
            f"int({remainder} >= {remainders[index]})"
            for remainder in remainders[:index]
        ]
        following = [
            f"int({remainder} > {remainders[index]})"
            for remainder in remainders[index + 1 :]
        ]
        rank = " + ".join(["0", *preceding, *following])
        return f"try_cast({floors[index]} + int({rank} < {shortfall}) AS bigint)"

    return [round_part(index) for index in range(len(parts))]
