"""Trace each row of the share mart back to its raw source cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricetrail.functions.periods import month_number, month_number_to_date
from pricetrail.models.chains import SERIES_KEY, staple_lines
from pricetrail.operators.lookup import Lookup
from pricetrail.plans.build import Build
from pricetrail.settings import FARMGATE, RETAIL, WHOLESALE
from pricetrail.staging.catalog import SNAPSHOT_KEY
from pricetrail.staging.layout import (
    CALENDAR_COLUMNS,
    is_staged,
    month_at,
    period_names,
)
from pricetrail.staging.lines import (
    LINE_KEY,
    explode_cells,
    deduplicate_lines,
    stage_lines,
)


def share_lineage(build: Build) -> DataFrame:
    """Return one row per share and source cell, with the cell's location and raw text.

    A month is in the mart only if exactly one cell gives it a positive price, so that cell is its
    source. Lines are joined to their series' months before exploding, to avoid shuffling cells.
    """
    month_no = month_number("month")
    series_months = build.shares.groupBy(*SERIES_KEY).agg(
        expr("max(months_in_period) AS span"),
        expr(f"collect_list({month_no}) AS shared"),
        expr(
            f"collect_list({month_no}) FILTER (WHERE wholesale_price IS NOT NULL) AS traded"
        ),
    )
    staged_lines = stage_lines(
        build.feed.split_lines, "struct(place, commodity) AS written"
    )
    matched_lines = staple_lines(
        staged_lines, build.places, build.products, (FARMGATE, RETAIL, WHOLESALE)
    )
    headers = build.feed.catalog.selectExpr(
        *SNAPSHOT_KEY, f"{period_names()} AS periods"
    )
    lines = (
        deduplicate_lines(
            matched_lines, *SERIES_KEY, "step", "written", *CALENDAR_COLUMNS, "cells"
        )
        .join(Lookup.of(series_months).for_join(), SERIES_KEY)
        .join(Lookup.of(headers).for_join(), SNAPSHOT_KEY)
    )
    price_cells = explode_cells(lines).where(f"{is_staged()} AND value > 0")
    dated_cells = price_cells.selectExpr(
        "*", f"{month_at()} AS own", "own - pmod(own, span) AS start"
    )
    source_cells = dated_cells.where(
        f"array_contains(if(step = '{WHOLESALE}', traded, shared), start)"
    )
    return source_cells.selectExpr(
        f"{month_number_to_date('start')} AS month",
        "geo_code",
        "staple",
        "step AS kind",
        f"{month_number_to_date('own')} AS cell_month",
        *LINE_KEY,
        "column_no",
        "written.*",
        "periods[nth] AS period",
        "cell",
        "value",
    )
