"""Price chains: a staple's farmgate, wholesale and retail price series, one row per location.

All table kinds are matched to staples in a single scan and combined in a single shuffle of whole
series. Downstream models can then compare supply chain steps, months or locations without joining
price panels.

    staple  geo_code   farmgate                                 retail
    Bean    000000000  start 576, prices [9.5, 9.8, null, ...]  start 577, prices [21.0, 22.4, ...]
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from pricetrail.functions.amounts import is_finite
from pricetrail.models.retail import official_places
from pricetrail.settings import CHANGE_ONLY, FARMGATE, NATIONAL_CODE, RETAIL, WHOLESALE
from pricetrail.staging.lines import filter_latest_snapshot
from pricetrail.staging.series import line_series, merge_series

SERIES_KEY = ["staple", "geo_code"]

# Maps each supply chain step to the kind of source table that holds its prices.
_KIND_BY_STEP = {
    RETAIL: RETAIL,
    FARMGATE: FARMGATE,
    WHOLESALE: WHOLESALE,
    CHANGE_ONLY: FARMGATE,
}

_FARM_PRODUCT_COLUMNS = ["retail_yield", "months_in_period"]


def place_codes(geolocations: DataFrame, geo_labels: DataFrame) -> DataFrame:
    """Map ``geo_label`` to ``geo_code``, using official names for retail and aliases otherwise."""
    retail = official_places(geolocations).selectExpr(
        "true AS is_retail", "geo_label", "geo_code"
    )
    return retail.unionByName(
        geo_labels.selectExpr("false AS is_retail", "geo_label", "geo_code")
    )


def with_place_code(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``geo_code`` from the :func:`place_codes` lookup to staged lines, null if unmatched."""
    flagged = lines.selectExpr("*", f"kind = '{RETAIL}' AS is_retail")
    return flagged.join(places, ["is_retail", "geo_label"], "left")


def staple_products(staples: DataFrame, commodity_maps: DataFrame) -> DataFrame:
    """Map each staple and ``step`` to its source commodity.

    ``source`` is the source table ID. It is empty for retail prices, which match any retail table.
    """
    is_valid_mapping = f"""
        kind IN ('{WHOLESALE}', '{CHANGE_ONLY}')
        OR (kind = '{FARMGATE}' AND retail_yield > 0 AND {is_finite("retail_yield")})"""
    mapped_products = commodity_maps.where(is_valid_mapping).selectExpr(
        "staple",
        "kind AS step",
        f"if(kind = '{CHANGE_ONLY}', '{FARMGATE}', kind) AS kind",
        "table_id AS source",
        "commodity",
        "retail_yield",
    )
    retail_products = staples.selectExpr(
        "staple",
        f"'{RETAIL}' AS step",
        f"'{RETAIL}' AS kind",
        "'' AS source",
        "commodity",
    )
    return mapped_products.unionByName(retail_products, allowMissingColumns=True)


def staple_chains(
    lines: DataFrame, places: DataFrame, products: DataFrame, steps: Sequence[str]
) -> DataFrame:
    """Build one row per staple and location, with a nullable series column for each step.

    Only positive prices are kept, since zero means nothing was sold. ``months_in_period`` is the
    farmgate reporting period, and ``retail_yield`` is retail units per unit of the farm product.
    The result is partitioned by staple (at most one row per location for each), and downstream
    transformations reuse that partitioning.
    """

    def first_for_step(step: str, column: str) -> Column:
        return expr(f"first({column}) FILTER (WHERE step = '{step}')")

    matched = staple_lines(lines, places, products, steps)
    segments = line_series(
        matched, *SERIES_KEY, "step", *_FARM_PRODUCT_COLUMNS, positive_only=True
    )
    series = merge_series(segments, partition_by=["staple"])
    return series.groupBy(*SERIES_KEY).agg(
        *(
            first_for_step(FARMGATE, column).alias(column)
            for column in _FARM_PRODUCT_COLUMNS
        ),
        *(first_for_step(step, "series").alias(step) for step in steps),
    )


def staple_lines(
    lines: DataFrame, places: DataFrame, products: DataFrame, steps: Sequence[str]
) -> DataFrame:
    """Return the latest lines for known locations, once per matching ``staple`` and ``step``."""
    # Change-only foods are identified as national by indent level, regardless of label spelling.
    is_national_farm = f"kind = '{FARMGATE}' AND geo_level = 'national'"
    geo_code = f"if(step = '{CHANGE_ONLY}', if({is_national_farm}, '{NATIONAL_CODE}', NULL), geo_code)"
    kinds = sorted({_KIND_BY_STEP[step] for step in steps})
    return (
        with_place_code(filter_latest_snapshot(lines, *kinds), places)
        .where(f"geo_code IS NOT NULL OR {is_national_farm}")
        .selectExpr("*", "if(is_retail, '', table_id) AS source")
        .join(products.where(col("step").isin(*steps)), ["kind", "source", "commodity"])
        .withColumn("geo_code", expr(geo_code))
        .where("geo_code IS NOT NULL")
    )
