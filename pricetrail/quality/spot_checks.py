"""Validate modelled prices against reference values looked up manually at the statistics office.

All other checks test internal consistency. This one catches systematic parser errors, such as
shifting every month by one column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, desc, expr, lit, when

from pricetrail.functions.amounts import is_finite
from pricetrail.models.chains import with_place_code
from pricetrail.operators.combine import union_all
from pricetrail.settings import CPI, FARMGATE, KINDS, RETAIL, WHOLESALE
from pricetrail.staging.lines import filter_latest_snapshot, priced_rows

# Maximum absolute difference between a modelled value and its reference value, by table kind.
TOLERANCES = {RETAIL: 0.005, FARMGATE: 0.005, WHOLESALE: 1e-9, CPI: 1e-9}

_SERIES_KEY = ["kind", "in_table", "in_place", "commodity"]
_CELL_KEY = [*_SERIES_KEY, "month"]


def evaluate_spot_checks(
    lines: DataFrame, place_codes: DataFrame, spot_checks: DataFrame
) -> DataFrame:
    """Return each spot check with the nearest modelled value for its cell and a ``passed`` flag."""
    checks = spot_checks.withColumns(_scope_columns()).withColumnRenamed(
        "price_month", "month"
    )
    expected = checks.where(is_finite("price")).select(*_CELL_KEY, "price")
    nearest = _match_nearest_candidate(
        expected, _find_candidates(lines, place_codes, expected)
    )
    joined = checks.join(nearest, expected.columns, "left")
    tolerance = coalesce(
        *(when(col("kind") == kind, x) for kind, x in TOLERANCES.items())
    )
    return joined.select(
        "check_id",
        "kind",
        col("price").alias("expected_price"),
        "found_price",
        coalesce(expr("abs(found_price - price)") <= tolerance, lit(False)).alias(
            "passed"
        ),
    )


def _scope_columns() -> dict[str, Column]:
    """Return the table and place join keys, using an empty string where a kind does not specify one."""
    kind = col("kind")
    return {
        "in_table": when(kind == FARMGATE, col("table_id")).otherwise(""),
        "in_place": when(kind.isin(RETAIL, FARMGATE), col("geo_code")).otherwise(""),
    }


def _find_candidates(
    lines: DataFrame, place_codes: DataFrame, expected: DataFrame
) -> DataFrame:
    """Return the values of the spot-checked cells, exploding only the lines of matching series."""
    checked_series = expected.groupBy(*_SERIES_KEY).agg(
        collect_set("month").alias("asked_months")
    )
    eligible_lines = filter_latest_snapshot(lines, *KINDS).where(
        f"kind <> '{WHOLESALE}' OR geo_level = 'national'"
    )
    matched = (
        with_place_code(eligible_lines, place_codes)
        .withColumns(_scope_columns())
        .join(checked_series, _SERIES_KEY)
    )
    prices = priced_rows(matched, *_SERIES_KEY, "asked_months")
    return prices.where("array_contains(asked_months, month)").select(
        *_CELL_KEY, "price"
    )


def _match_nearest_candidate(expected: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the nearest candidate for each distinct price of a cell, preferring the lower on a tie.

    Sorting the union finds the neighbours without a many-to-many join of checks and candidates.
    Prices are deduplicated first, so a cell with many spot checks still has a small window partition.
    """
    prices = (
        union_all([expected, candidates.withColumn("candidate", col("price"))])
        .groupBy(*_CELL_KEY, "price")
        .agg(F.max("candidate").alias("candidate"))
    )
    cell_window = Window.partitionBy(*_CELL_KEY)
    neighbours = prices.withColumns(
        {
            "below": F.max("candidate").over(cell_window.orderBy("price")),
            "above": F.min("candidate").over(cell_window.orderBy(desc("price"))),
        }
    )
    nearest_expr = "if(below IS NULL OR above - price < price - below, above, below) AS found_price"
    return neighbours.selectExpr(*_CELL_KEY, "price", nearest_expr)
