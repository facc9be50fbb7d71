"""Tests that quality checks detect model faults, injected because no input can trigger them."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col, expr, lit

from pricetrail.models import chains
from pricetrail.plans.build import FullBuild
from pricetrail.quality import marts, recompute, rules
from pricetrail.sources.tables import Tables
from pricetrail.staging import series
from tests.support.office import (
    JANUARY,
    NATION,
    CLEAN_HEADER,
    csv_line,
    make_clean_lines,
    make_clean_office,
)
from tests.support.results import rows, table

SINGLE_ROW_FILTER = (
    f"staple = 'Bean' AND geo_code = '{NATION}' AND month = '2020-03-01'"
)


class FaultyBuild(FullBuild):
    """A build with a fault injected into each model."""

    @property
    def staple_prices(self):
        return super().staple_prices.where(f"NOT ({SINGLE_ROW_FILTER})")

    @property
    def farmer_share_monthly(self):
        perturbed_store_cut = expr(f"store_cut + if({SINGLE_ROW_FILTER}, 1e-6, 0)")
        return super().farmer_share_monthly.withColumn("store_cut", perturbed_store_cut)

    @property
    def food_verdicts(self):
        faulty_columns = {
            "verdict": lit("guilty"),
            "down_pass_through": lit(7.0),
            "middle_then": expr("if(staple = 'Bean', 0, middle_then)"),
            "cpi_change": expr("if(staple = 'Leek', NULL, cpi_change)"),
        }
        return super().food_verdicts.withColumns(faulty_columns)

    @property
    def growth_since_2018(self):
        growth = super().growth_since_2018
        return growth.union(
            growth.where("staple = 'Leek'").withColumn("change_only", lit(True))
        )

    @property
    def price_changes_yearly(self):
        changes = super().price_changes_yearly.withColumn(
            "farm_change", lit(None).cast("double")
        )
        duplicates = changes.where("staple = 'Bean'").withColumn(
            "change_only", lit(True)
        )
        return changes.union(duplicates)

    @property
    def seasonal_index(self):
        return super().seasonal_index.where(
            "(staple, year, calendar_month) <> ('Bean', 2020, 3)"
        )

    @property
    def seasonal_baseline(self):
        invalid_ratio_low = expr("if(calendar_month = 5, 9, ratio_low)")
        return super().seasonal_baseline.withColumn("ratio_low", invalid_ratio_low)


@pytest.fixture(scope="module")
def faulty(spark, tidy_tables):
    return FaultyBuild.over(spark, tidy_tables)


def test_recompute_counts_each_injected_fault(faulty):
    price_count = 2 * 3 * 8 * 12
    assert rows(recompute.count_mismatches(faulty)) == [
        ("farmer_share", price_count, 0),
        ("growth", 3, 1),
        ("pass_through", 2, 2),
        ("staple_changes", price_count, 1),
        ("verdicts", 2, 2),
        ("wholesale_split", price_count, 1),
        ("yearly_changes", 3, 3),
    ]


def test_mismatch_reports_key_with_actual_and_expected_values(faulty):
    mismatch = json.loads(
        dict(rows(recompute.find_mismatches(faulty)))["wholesale_split"]
    )
    assert (mismatch["staple"], mismatch["month"]) == ("Bean", "2020-03-01")
    assert mismatch["actual"]["store_cut"] - mismatch["expected"][
        "store_cut"
    ] == pytest.approx(1e-6)


def test_recompute_handles_nulls_duplicates_and_gaps(spark, untidy_tables):
    # The staple with a null name is unmatched in the two marts that contain it.
    assert rows(recompute.count_mismatches(FullBuild.over(spark, untidy_tables))) == [
        ("farmer_share", 601, 0),
        ("growth", 6, 1),
        ("pass_through", 4, 0),
        ("staple_changes", 1133, 0),
        ("verdicts", 4, 0),
        ("wholesale_split", 601, 0),
        ("yearly_changes", 5, 1),
    ]


def test_mart_rules_count_each_injected_fault(faulty):
    assert rows(
        rules.count_violations(marts.mart_rules(faulty)), "rule", "violations"
    ) == [
        ("band_sane", 2),
        ("cpi_change_present", 1),
        ("cuts_add_up", 1),
        ("growth_staple_unique", 2),
        ("middle_then_positive", 1),
        ("ratios_average_one", 1),
        ("yearly_staple_unique", 2),
    ]


def tenfold_prices(*arguments, **options):
    scaled_series = col("series").withField(
        "prices", expr("transform(series.prices, x -> x * 10)")
    )
    return series.line_series(*arguments, **options).withColumn("series", scaled_series)


def swapped_products(*tables, products=chains.staple_products):
    swapped_commodity = expr("if(step = 'farmgate', 'LEEK', commodity)")
    return products(*tables).withColumn("commodity", swapped_commodity)


UPSTREAM_FAULTS = {
    "parsing": (chains, "line_series", tenfold_prices),
    "dating": (series, "_CELLS_BY_MONTH", "slice(split(cells, ','), 1, 96)"),
    "matching": (chains, "staple_products", swapped_products),
    "merging": (series, "overlay", lambda left, right: left),
}


@pytest.fixture(scope="module")
def two_line_tables(tmp_path_factory):
    """Write tables that pass every check, with one farmgate series split across two lines."""
    first_line, *other_lines = make_clean_lines(0.4)
    cells = first_line.split(",")[2:]
    halves = [[*cells[:50], *["."] * 54], [*["."] * 50, *cells[50:]]]
    lines = [*(csv_line("TAVELORA", "BEAN", *half) for half in halves), *other_lines]
    office = make_clean_office().release("F", JANUARY, CLEAN_HEADER, lines)
    return office.write(tmp_path_factory.mktemp("two-line"))


def test_rules_skip_nulls_and_null_parent_key_does_not_mask_violations(spark):
    codes = table(spark, "code string", ("a",), ("a",), ("b",), (None,))
    parent = table(spark, "code string", ("a",), ("a",), (None,))
    rule_results = {
        "accepted": rules.expect_accepted_values(codes, "code", ["b"]),
        "found_in": rules.found_in(codes, parent, "code"),
        "no_subjects": rules.not_null(codes.limit(0), ["code"], "code"),
        "not_null": rules.not_null(codes, ["code"], "code"),
        "unique": rules.expect_unique(codes, "code"),
    }
    assert rows(rules.count_violations(rule_results)) == [
        ("accepted", 3, 2),
        ("found_in", 3, 1),
        ("no_subjects", 0, 0),
        ("not_null", 4, 1),
        ("unique", 3, 2),
    ]
