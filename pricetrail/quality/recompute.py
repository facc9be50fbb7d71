"""Reconcile the published metrics against an independent recomputation.

The models parse each line into a series array, overlay the series for each food, and align them
by offset. This module starts from the staged lines and lookup tables instead. It parses prices and
dates per cell, does its own staple and place matching, and uses SQL aggregations, windows and
joins, so a bug in either implementation shows up as a mismatch. The logic they share (splitting
lines into labels and cells, and parsing headers) is covered by the spot checks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricetrail.concurrency import run_concurrently
from pricetrail.functions.places import IS_NATIONAL
from pricetrail.models.chains import SERIES_KEY
from pricetrail.models.growth import FOOD_KEY
from pricetrail.models.staples import PRICE_KEY
from pricetrail.operators.compare import Comparison
from pricetrail.plans.build import Build
from pricetrail.quality import rules
from pricetrail.settings import FARMGATE, NATIONAL_CODE, RETAIL, WHOLESALE
from pricetrail.sources.scratch import checkpointed, checkpoint_with_metrics, stored
from pricetrail.staging.layout import CALENDAR_COLUMNS
from pricetrail.staging.lines import LINE_KEY, filter_latest_snapshot, priced_rows

# Each line explodes into about 100 cells, which a single task then groups and sorts in memory.
_LINES_PER_TASK = 10_000

_STAPLE_LINES_SQL = """
    WITH spellings AS (
        SELECT true AS in_stores, lower(geolocation) AS spelling, geo_code FROM {geolocations}
        UNION ALL
        SELECT false, geo_label, geo_code FROM {geo_labels}
    ),
    wanted AS (
        SELECT staple, 'retail' AS step, 'retail' AS kind, '' AS table_id, commodity, 1D AS units
        FROM {staples}
        UNION ALL
        SELECT
            staple, kind, if(kind = 'wholesale', kind, 'farmgate'), table_id, commodity,
            if(kind = 'farmgate', retail_yield, 1D)
        FROM {commodity_maps}
        WHERE kind IN ('farmgate', 'wholesale', 'change_only')
    )
    SELECT
        l.*, w.staple, w.step, w.units,
        if(w.step = 'change_only', if(geo_level = 'national', :nation, NULL), geo_code) AS geo_code
    FROM {lines} l
    LEFT JOIN spellings s ON s.spelling = l.geo_label AND s.in_stores = (l.kind = 'retail')
    JOIN wanted w
        ON w.kind = l.kind AND w.commodity = l.commodity
        AND w.table_id = if(l.kind = 'retail', '', l.table_id)
    WHERE w.units > 0 AND w.units < double('infinity')
"""

# Emit each price for its own month and 12 months later to pair year-over-year values without a sort.
_STORE_CHANGES_SQL = """
    WITH dated AS (
        SELECT staple, geo_code, add_months(month, age) AS month, age, price
        FROM {prices}
        LATERAL VIEW explode(array(0, 12)) AS age
    ),
    counted AS (
        SELECT
            staple, geo_code, month,
            CASE count_if(age = 0 AND price > 0)
                WHEN 1 THEN max(price) FILTER (WHERE age = 0) END AS store,
            CASE count_if(age = 12 AND price > 0)
                WHEN 1 THEN max(price) FILTER (WHERE age = 12) END AS store_year_ago
        FROM dated
        GROUP BY staple, geo_code, month
    )
    SELECT month, geo_code, staple, (store - store_year_ago) / store_year_ago AS change_year
    FROM counted
    WHERE store IS NOT NULL
"""

_FARM_PLACE_LINES_SQL = """
    SELECT * FROM {lines} WHERE geo_code = :nation OR geo_code IN (SELECT geo_code FROM {labels})
"""

# The window sorts by geo_code first, so scans for national rows can skip the other places' pages.
_PERIOD_PRICES_SQL = """
    WITH counted AS (
        SELECT
            staple, geo_code, month,
            max(months_in_period) FILTER (WHERE step = 'farmgate') AS span,
            CASE count_if(step = 'farmgate')
                WHEN 1 THEN max(price / units) FILTER (WHERE step = 'farmgate') END AS farm,
            CASE count_if(step = 'wholesale')
                WHEN 1 THEN max(price) FILTER (WHERE step = 'wholesale') END AS trade,
            CASE count_if(step = 'retail')
                WHEN 1 THEN max(price) FILTER (WHERE step = 'retail') END AS store,
            CASE count_if(step = 'change_only')
                WHEN 1 THEN max(price) FILTER (WHERE step = 'change_only') END AS other_farm
        FROM {prices}
        WHERE price > 0
        GROUP BY staple, geo_code, month
    ),
    months AS (
        SELECT
            *,
            lead(month, 2) OVER series = month + INTERVAL 2 MONTHS AS starts_three,
            (store + lead(store) OVER series + lead(store, 2) OVER series) / 3 AS store_of_three,
            (trade + lead(trade) OVER series + lead(trade, 2) OVER series) / 3 AS trade_of_three
        FROM counted
        WINDOW series AS (PARTITION BY geo_code, staple ORDER BY month)
    ),
    periods AS (
        SELECT staple, geo_code, month, period.*
        FROM months
        LATERAL VIEW stack(
            2,
            false, span, if(span = 1 OR starts_three, farm, NULL),
                if(span = 1, store, store_of_three), if(span = 1, trade, trade_of_three),
            true, 1, other_farm, store, NULL
        ) period AS change_only, span, farm, store, wholesale_price
    )
    SELECT *
    FROM periods p
    ANTI JOIN (SELECT DISTINCT staple, geo_code, price_month FROM {exclusions}) x
        ON x.staple = p.staple AND x.geo_code = p.geo_code AND coalesce(price_month, month) = month
        AND NOT change_only
    WHERE farm IS NOT NULL AND store IS NOT NULL
"""

_SHARES_SQL = """
    SELECT
        month, geo_code, staple, wholesale_price,
        farm / store AS farmer_share,
        wholesale_price - farm AS trader_cut,
        store - wholesale_price AS store_cut
    FROM {months}
    WHERE NOT change_only
"""

_NATIONAL_SQL = """
    SELECT
        staple, change_only, month, span, farm, store,
        max(span) OVER year_ago AS span_year_ago,
        max(farm) OVER year_ago AS farm_year_ago,
        max(store) OVER year_ago AS store_year_ago
    FROM {months}
    WINDOW year_ago AS (
        PARTITION BY staple, change_only ORDER BY month
        RANGE BETWEEN INTERVAL 1 YEAR PRECEDING AND INTERVAL 1 YEAR PRECEDING
    )
"""

_GROWTH_SQL = """
    WITH aged AS (
        SELECT
            *,
            year(month) = :base_year AS is_base,
            months_between(:now_end, month) AS age,
            age >= 0 AND age < 12 AS is_recent
        FROM {national}
    ),
    means AS (
        SELECT
            staple, change_only,
            avg(farm) FILTER (WHERE is_base) AS base_farm,
            avg(store) FILTER (WHERE is_base) AS base_store,
            avg(store - farm) FILTER (WHERE is_base) AS base_gap,
            avg(farm) FILTER (WHERE is_recent) AS recent_farm,
            avg(store) FILTER (WHERE is_recent) AS recent_store,
            avg(store - farm) FILTER (WHERE is_recent AND NOT is_base) AS recent_gap
        FROM aged
        WHERE staple IS NOT NULL AND (is_base OR is_recent)
        GROUP BY staple, change_only
    )
    SELECT
        staple, change_only,
        (recent_farm - base_farm) / base_farm AS farm_change,
        (recent_store - base_store) / base_store AS store_change,
        try_divide(recent_gap - base_gap, base_gap) AS middle_change,
        NOT change_only AND recent_gap IS NOT NULL AS is_judged
    FROM means
    WHERE base_farm IS NOT NULL AND recent_farm IS NOT NULL
"""

_VERDICTS_SQL = """
    WITH goods AS (
        SELECT *, months_between(:now_end, month) AS age
        FROM {cpi}
        WHERE commodity = :all_goods
    ),
    levels AS (
        SELECT
            avg(cpi) FILTER (WHERE year(month) = :base_year) AS base,
            avg(cpi) FILTER (WHERE age >= 0 AND age < 12) AS recent
        FROM goods
    ),
    judged AS (
        SELECT
            staple, middle_change,
            (SELECT try_divide(recent - base, base) FROM levels) AS cpi_change
        FROM {growth}
        WHERE is_judged
    )
    SELECT *, if(middle_change > cpi_change + :margin, 'suspicious', 'cleared') AS verdict
    FROM judged
"""

# The broadcast side has one row per calendar month.
_PASS_THROUGH_SQL = """
    WITH monthly AS (
        SELECT month, avg(cpi) AS cpi FROM {cpi} WHERE commodity = :all_goods GROUP BY month
    ),
    deflated AS (
        SELECT /*+ BROADCAST(n, y) */
            staple,
            farm / n.cpi * 100 AS farm,
            store / n.cpi * 100 AS store,
            farm_year_ago / y.cpi * 100 AS farm_year_ago,
            store_year_ago / y.cpi * 100 AS store_year_ago
        FROM {national} p
        JOIN monthly n ON n.month = p.month
        JOIN monthly y ON y.month = add_months(p.month, -12)
        WHERE NOT change_only AND span = 1 AND span_year_ago = 1 AND n.cpi > 0 AND y.cpi > 0
    ),
    moves AS (
        SELECT
            staple, farm > farm_year_ago AS rose,
            try_divide(sum(store) - sum(store_year_ago), sum(farm) - sum(farm_year_ago)) AS passed
        FROM deflated
        WHERE abs(farm / farm_year_ago - 1) > :threshold
        GROUP BY staple, rose
    )
    SELECT
        staple,
        max(passed) FILTER (WHERE rose) AS up_pass_through,
        max(passed) FILTER (WHERE NOT rose) AS down_pass_through
    FROM {growth}
    LEFT JOIN moves USING (staple)
    WHERE is_judged
    GROUP BY staple
"""

_YEARLY_CHANGES_SQL = """
    SELECT
        staple, change_only,
        (farm - farm_year_ago) / farm_year_ago AS farm_change,
        (store - store_year_ago) / store_year_ago AS store_change
    FROM {national}
    WHERE month = date(if(span = 1, :newest_month, :newest_quarter))
        AND staple IS NOT NULL AND farm_year_ago IS NOT NULL
"""


def count_mismatches(build: Build) -> DataFrame:
    """Count the compared and mismatched keys for each metric group."""
    comparisons = build_comparisons(build)
    matched_counts = {
        name: comparison.settled_rows for name, comparison in comparisons.items()
    }
    totals = rules.count_violations(
        _as_rules(comparisons), already_passed=matched_counts
    )
    return totals.toDF("check_name", "rows_compared", "mismatches")


def find_mismatches(build: Build) -> DataFrame:
    """Return each mismatched key with its modelled and recomputed values."""
    return rules.find_violations(_as_rules(build_comparisons(build)))


def build_comparisons(build: Build) -> dict[str, Comparison]:
    """Build a comparison of modelled and recomputed values for each metric group."""
    spark = build.tables.spark
    actions = {
        "models": partial(build.chains, RETAIL),
        "again": partial(_lines_again, build),
    }
    retail_lines, farm_place_lines = run_concurrently(spark, actions)["again"]
    return _compare_in_parallel(
        build, {_stores: retail_lines, _farms: farm_place_lines}
    )


def _compare_in_parallel(
    build: Build, inputs: Mapping[Callable, DataFrame]
) -> dict[str, Comparison]:
    """Run each comparison function on its input concurrently and merge the results."""
    actions = {
        compare.__name__: partial(compare, build, df) for compare, df in inputs.items()
    }
    results = run_concurrently(build.tables.spark, actions)
    return {
        name: comparison
        for result in results.values()
        for name, comparison in result.items()
    }


def _lines_again(build: Build) -> tuple[DataFrame, DataFrame]:
    """Return the staples' retail lines, and all their lines for places that can have a farmgate price.

    Lines are repartitioned by series key before being exploded. Later aggregations and sorts reuse
    that partitioning, so the exploded cells are never shuffled.
    """
    spark = build.tables.spark
    lines = filter_latest_snapshot(build.lines, RETAIL, FARMGATE, WHOLESALE)
    lookup_names = ("staples", "commodity_maps", "geolocations", "geo_labels")
    staple_lines = spark.sql(
        _STAPLE_LINES_SQL,
        {"nation": NATIONAL_CODE},
        lines=lines,
        **{name: build.tables[name] for name in lookup_names},
    )
    columns = [*SERIES_KEY, "step", "units"]
    mapped_lines = staple_lines.where("geo_code IS NOT NULL").select(
        *LINE_KEY, *columns, *CALENDAR_COLUMNS, "cells"
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, lines.count() // _LINES_PER_TASK
    )
    mapped_lines = checkpointed(mapped_lines)
    retail_lines = mapped_lines.where(col("step") == RETAIL)
    farm_place_lines = spark.sql(
        _FARM_PLACE_LINES_SQL,
        {"nation": NATIONAL_CODE},
        lines=mapped_lines,
        labels=build.tables["geo_labels"],
    )
    return retail_lines.repartition(
        num_partitions, *SERIES_KEY
    ), farm_place_lines.repartition(num_partitions, *SERIES_KEY)


def _recompute_period_prices(build: Build, lines: DataFrame) -> DataFrame:
    """Pair each eligible farmgate price with the retail and wholesale prices for its month or quarter."""
    prices = priced_rows(lines, *SERIES_KEY, "step", "units", "months_in_period")
    exclusions = build.tables["share_exclusions"]
    return stored(
        build.tables.spark.sql(_PERIOD_PRICES_SQL, prices=prices, exclusions=exclusions)
    )


def _stores(build: Build, lines: DataFrame) -> dict[str, Comparison]:
    """Compare retail price changes by checksum, without materializing this largest set of prices."""
    recomputed = build.tables.spark.sql(
        _STORE_CHANGES_SQL, prices=priced_rows(lines, *SERIES_KEY)
    )
    comparison = Comparison(build.staple_prices, recomputed, PRICE_KEY)
    return {"staple_changes": comparison.narrowed(["staple"])}


def _farms(build: Build, lines: DataFrame) -> dict[str, Comparison]:
    months = _recompute_period_prices(build, lines)
    return _compare_in_parallel(build, {_shares: months, _national: months})


def _shares(build: Build, months: DataFrame) -> dict[str, Comparison]:
    wholesale_columns = ["wholesale_price", "trader_cut", "store_cut"]
    recomputed = _recompute_shares(months)
    comparison = Comparison(build.farmer_share_monthly, recomputed, PRICE_KEY).of(
        "farmer_share", *wholesale_columns
    )
    comparison = comparison.narrowed(SERIES_KEY)
    return {
        "farmer_share": comparison.of("farmer_share"),
        "wholesale_split": comparison.of(*wholesale_columns),
    }


def _national(build: Build, months: DataFrame) -> dict[str, Comparison]:
    actions = {"marts": build.marts, "again": partial(_national_again, build, months)}
    recomputed = run_concurrently(build.tables.spark, actions)["again"]
    return {
        "verdicts": Comparison(build.food_verdicts, recomputed["verdicts"], ["staple"]),
        "pass_through": Comparison(
            build.food_verdicts, recomputed["pass_through"], ["staple"]
        ),
        "growth": Comparison(build.growth_since_2018, recomputed["growth"], FOOD_KEY),
        "yearly_changes": Comparison(
            build.price_changes_yearly, recomputed["yearly_changes"], FOOD_KEY
        ),
    }


def _national_again(build: Build, months: DataFrame) -> dict[str, DataFrame]:
    sql = build.tables.spark.sql
    settings = build.settings
    months = months.where(IS_NATIONAL)
    national, recent_period_end, latest_month, latest_quarter = checkpoint_with_metrics(
        sql(_NATIONAL_SQL, months=months),
        "string(max(if(change_only, NULL, month)))",
        "string(max(if(span = 1, month, NULL)))",
        "string(max(if(span > 1, month, NULL)))",
    )
    parameters = {
        "base_year": settings.base_year,
        "now_end": recent_period_end,
        "newest_month": latest_month,
        "newest_quarter": latest_quarter,
        "all_goods": settings.index.all_goods,
        "margin": settings.verdict_margin,
        "threshold": settings.move_threshold,
    }
    growth = checkpointed(sql(_GROWTH_SQL, parameters, national=national))
    inputs = {"national": national, "growth": growth, "cpi": build.cpi}
    return {
        "verdicts": sql(_VERDICTS_SQL, parameters, **inputs),
        "pass_through": sql(_PASS_THROUGH_SQL, parameters, **inputs),
        "growth": growth.drop("middle_change", "is_judged"),
        "yearly_changes": sql(_YEARLY_CHANGES_SQL, parameters, national=national),
    }


def _recompute_shares(months: DataFrame) -> DataFrame:
    return months.sparkSession.sql(_SHARES_SQL, months=months)


def _as_rules(comparisons: dict[str, Comparison]) -> rules.Rules:
    return {
        name: rules.expect_condition(
            x.side_by_side(), [*x.key, "actual", "expected"], ~col("differs")
        )
        for name, x in comparisons.items()
    }
