"""Window helpers for monthly series. Lags use calendar months, so gaps do not shift the offset.

A series has at most one row per ``month``, so the number of months bounds every window's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricetrail.functions.periods import month_number


def month_ordered_window(*keys: str) -> str:
    """Return an SQL window clause partitioned by ``keys`` and ordered by month."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY month)"


def full_series_window(*keys: str) -> str:
    """Return an SQL window clause over a whole series. The ordering makes sums deterministic."""
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY month {unbounded_frame})"


def with_month_lag(
    df: DataFrame, keys: Sequence[str], months: int, **lag_cols: str
) -> DataFrame:
    """Add, for each ``name=column``, the column's value exactly ``months`` calendar months earlier.

    The value is null if the series lacks that month. This takes one sort instead of a self-join.
    """
    lag_window = f"""OVER (
        PARTITION BY {", ".join(keys)} ORDER BY _month_no
        RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING
    )"""
    lag_exprs = (
        f"first({column}) {lag_window} AS {name}" for name, column in lag_cols.items()
    )
    numbered = df.selectExpr("*", f"{month_number('month')} AS _month_no")
    return numbered.selectExpr("* EXCEPT (_month_no)", *lag_exprs)
