"""Validate source snapshots for malformed lines and missing tables, places or commodities."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    collect_set,
    count,
    countDistinct,
    explode,
    expr,
    lit,
    when,
)

from pricetrail.functions.cells import is_missing_mark
from pricetrail.models.retail import official_places
from pricetrail.operators.combine import union_all
from pricetrail.operators.coverage import missing_members, with_match_flag
from pricetrail.settings import CPI, FARMGATE, RETAIL, WHOLESALE, PriceIndex
from pricetrail.staging.layout import CALENDAR_COLUMNS, is_staged
from pricetrail.staging.lines import (
    LINE_KEY,
    explode_cells,
    filter_latest_snapshot,
    filter_by_kind,
    deduplicate_lines,
    staged_rows,
)

# A release with less than this fraction of the previous release's filled cells is likely truncated.
MIN_FILLED_SHARE = Fraction(9, 10)


def find_rejects(lines: DataFrame) -> DataFrame:
    """Return malformed lines, and staged cells that are neither numeric nor a missing-value marker."""
    unreadable_lines = deduplicate_lines(
        lines.where("NOT is_readable"),
        "kind",
        *CALENDAR_COLUMNS,
        "cells",
        "unsound_text",
    )
    # Give each malformed line one empty cell so that the explode does not drop it.
    cells = explode_cells(unreadable_lines.fillna({"cells": ""}))
    is_invalid_cell = f"{is_staged()} AND NOT (is_number OR {is_missing_mark('cell')})"
    return cells.where(f"unsound_text IS NOT NULL OR ({is_invalid_cell})").selectExpr(
        *LINE_KEY,
        "if(unsound_text IS NULL, column_no, 0) AS column_no",
        "if(unsound_text IS NULL, 'bad_cell', 'bad_line') AS problem",
        "coalesce(unsound_text, cell) AS raw_text",
    )


def find_table_problems(lines: DataFrame, source_tables: DataFrame) -> DataFrame:
    """Return known tables that are empty or missing, and retail tables that are unlisted or lack a group."""
    is_latest = col("snapshot_rank") == 1
    is_retail = col("kind") == RETAIL
    has_data = expr(f"if(kind = '{CPI}', gives_prices, gives_rows)")
    delivered_tables = lines.groupBy("table_id").agg(
        bool_or(is_latest & has_data).alias("is_filled"),
        bool_or(is_retail & col("gives_rows")).alias("has_retail_rows"),
        bool_or(is_retail & is_latest & col("gives_prices")).alias("has_store_prices"),
    )
    known_tables = source_tables.selectExpr(
        "table_id", "commodity_group", "true AS is_listed"
    )
    problem_expr = """
        CASE
            WHEN is_listed IS NULL AND has_retail_rows THEN 'unlisted'
            WHEN is_listed AND is_filled IS NOT TRUE THEN 'missing'
            WHEN is_listed AND commodity_group IS NULL AND has_store_prices THEN 'no_group'
        END AS problem"""
    problems = known_tables.join(delivered_tables, "table_id", "full").selectExpr(
        "table_id", problem_expr
    )
    return problems.where("problem IS NOT NULL")


def find_missing_places(
    lines: DataFrame, source_tables: DataFrame, geolocations: DataFrame
) -> DataFrame:
    """Return the official places missing from each listed retail table's latest snapshot."""
    places = official_places(geolocations)
    present = (
        filter_latest_snapshot(lines, RETAIL)
        .where("gives_rows")
        .join(places, "geo_label")
    )
    retail_tables = source_tables.where(col("kind") == RETAIL).select("table_id")
    missing = missing_members(retail_tables, places.select("geo_code"), present)
    return missing.join(geolocations, "geo_code").select(
        "table_id", "geo_code", "geolocation"
    )


def find_label_problems(lines: DataFrame, place_codes: DataFrame) -> DataFrame:
    """Return place labels that are unmapped or have an invalid indent, with affected row counts."""
    prices = filter_by_kind(lines, RETAIL, FARMGATE, WHOLESALE)
    prices = prices.withColumn("is_retail", col("kind") == RETAIL)
    flagged_lines = (
        with_match_flag(prices, place_codes, ["is_retail", "geo_label"], "known")
        .withColumn("unplaced", expr("snapshot_rank = 1 AND NOT known"))
        .where("unplaced OR geo_level IS NULL")
    )
    problem_expr = """
        explode(array(
            if(unplaced AND is_retail AND price IS NOT NULL, 'unknown_place', NULL),
            if(unplaced AND NOT is_retail, 'unmapped_label', NULL),
            if(geo_level IS NULL, 'bad_indent', NULL)
        )) AS problem"""
    return (
        staged_rows(
            flagged_lines,
            "table_id",
            "geolocation",
            "geo_level",
            "is_retail",
            "unplaced",
        )
        .selectExpr("table_id", "geolocation", problem_expr)
        .where("problem IS NOT NULL")
        .groupBy("table_id", "geolocation", "problem")
        .agg(count("*").alias("staged_rows"))
    )


def find_missing_commodities(lines: DataFrame, commodity_maps: DataFrame) -> DataFrame:
    """Return farmgate and wholesale mappings whose commodity is not in their table's latest snapshot."""
    staged = filter_latest_snapshot(lines, FARMGATE, WHOLESALE).where("gives_rows")
    join_keys = ["kind", "table_id", "commodity"]
    mappings = filter_by_kind(commodity_maps, FARMGATE, WHOLESALE)
    return mappings.join(
        staged.select(*join_keys).distinct(), join_keys, "anti"
    ).select("staple", *join_keys)


def has_too_few_filled_cells(filled: Column, previous_filled: Column) -> Column:
    """Check if ``filled`` is below ``MIN_FILLED_SHARE`` of ``previous_filled``, using exact arithmetic."""
    return (
        filled * MIN_FILLED_SHARE.denominator
        < previous_filled * MIN_FILLED_SHARE.numerator
    )


def find_underfilled_tables(lines: DataFrame) -> DataFrame:
    """Return retail tables whose latest release has far fewer prices than the previous one."""
    price_counts = deduplicate_lines(
        filter_by_kind(lines, RETAIL), "snapshot_rank", "price_count"
    )
    table_totals = price_counts.groupBy("table_id").agg(
        expr("sum(if(snapshot_rank = 1, price_count, 0)) AS latest_filled"),
        expr("sum(if(snapshot_rank = 2, price_count, 0)) AS previous_filled"),
    )
    return table_totals.where(
        has_too_few_filled_cells(col("latest_filled"), col("previous_filled"))
    )


def find_cpi_problems(cpi: DataFrame, index: PriceIndex) -> DataFrame:
    """Return CPI groups that are missing, unexpected, not national, or have duplicate months."""
    problem = (
        when(~col("commodity").isin(*index.groups), "unexpected_group")
        .when(col("geolocation") != index.place, "wrong_place")
        .when(col("row_count") != col("month_count"), "repeated_month")
    )
    invalid = (
        cpi.groupBy("commodity", "geolocation")
        .agg(count("*").alias("row_count"), countDistinct("month").alias("month_count"))
        .select(
            "commodity",
            "geolocation",
            problem.alias("problem"),
            "row_count",
            "month_count",
        )
        .where("problem IS NOT NULL")
    )
    expected_rows = cpi.where(col("commodity").isin(*index.groups))
    missing_groups = array_except(lit(list(index.groups)), collect_set("commodity"))
    missing = expected_rows.agg(missing_groups.alias("absent")).select(
        explode("absent").alias("commodity"),
        lit(index.place).alias("geolocation"),
        lit("missing").alias("problem"),
        lit(0).alias("row_count"),
        lit(0).alias("month_count"),
    )
    return union_all([invalid, missing])
