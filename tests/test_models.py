"""Tests for the mart models, using synthetic price data small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pytest import approx

from pricetrail.models import inflation, verdicts
from pricetrail.plans.build import FullBuild
from pricetrail.settings import PriceIndex
from tests.support.office import (
    INDEX_LABELS,
    JANUARY,
    LABELS,
    NATION,
    SPECIES_LABELS,
    Office,
    index_months,
    csv_line,
    months,
    quarters,
)
from tests.support.results import rows, table

YEARS = range(2018, 2026)

# Offset from the base leek price of 100, added each January and subtracted each February.
LEEK_SWINGS = {2018: 10, 2019: 50, 2020: 20, 2021: 0, 2022: 30, 2023: 40}


def make_price_line(
    commodity: str, periods: list[str], prices: dict[str, object]
) -> str:
    return csv_line(
        "TAVELORA", commodity, *(prices.get(period, "..") for period in periods)
    )


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    monthly_periods = months(*YEARS)
    quarterly_periods = quarters(*YEARS)
    cpi_periods = index_months(*YEARS)
    dates = ["2018 January", "2018 February", "2024 June", "2025 June", "2025 July"]
    leek_prices = dict.fromkeys([*months(*LEEK_SWINGS), "2024 January"], 100)
    for year, swing in LEEK_SWINGS.items():
        leek_prices |= {f"{year} January": 100 + swing, f"{year} February": 100 - swing}
    retail_lines = [
        make_price_line(
            "GRAIN", monthly_periods, dict(zip(dates, [40, 60, 90, 150, 150]))
        ),
        make_price_line(
            "CARP", monthly_periods, dict(zip(months(2025), [10, 20, 60, 50, 50]))
        ),
        make_price_line(
            "CHOP", monthly_periods, dict(zip(dates, [200, "..", 250, 300]))
        ),
        make_price_line("LEEK", monthly_periods, leek_prices),
    ]
    farmgate_lines = [
        make_price_line(
            "Sheaf", monthly_periods, dict(zip(dates, [10, 10, 15, 30, 30]))
        ),
        make_price_line(
            "Goat", monthly_periods, dict(zip(dates, [100, 100, "0.00", 120]))
        ),
    ]
    wholesale_lines = [
        make_price_line(
            "Grain", monthly_periods, {"2018 January": 25, "2025 June": 90}
        ),
        make_price_line(
            "Carp", monthly_periods, {"2025 January": 9, "2025 February": 9}
        ),
    ]
    fish_lines = [
        make_price_line(
            "..Carp", quarterly_periods, {"2025 Quarter 1": 15, "2025 Quarter 2": 15}
        )
    ]
    cpi_levels = {"2018 Jan": 100, "2024 Jun": 150, "2025 Jun": 200, "2025 Dec": 900}
    cpi_lines = [make_price_line(PriceIndex().all_goods, cpi_periods, cpi_levels)]

    office = Office().with_places()
    for table_id, kind, labels, periods, lines in [
        ("R", "retail", LABELS, monthly_periods, retail_lines),
        ("F", "farmgate", LABELS, monthly_periods, farmgate_lines),
        ("W", "wholesale", LABELS, monthly_periods, wholesale_lines),
        ("Q", "farmgate", SPECIES_LABELS, quarterly_periods, fish_lines),
        ("P", "cpi", INDEX_LABELS, cpi_periods, cpi_lines),
    ]:
        office.table(table_id, kind, labels).release(
            table_id, JANUARY, [*labels, *periods], lines
        )
    for staple in ("Grain", "Carp", "Chop", "Leek"):
        office.add("staples", (staple, "Food", "kg", staple.upper()))
    office.add(
        "commodity_maps",
        ("Grain", "farmgate", "F", "Sheaf", 0.5),
        ("Grain", "wholesale", "W", "Grain"),
        ("Carp", "farmgate", "Q", "Carp", 1.0),
        ("Carp", "wholesale", "W", "Carp"),
        ("Chop", "change_only", "F", "Goat"),
    )
    office.add("share_exclusions", (NATION, "Grain", date(2025, 7, 1)))
    return FullBuild.over(spark, office.write(tmp_path_factory.mktemp("worked")))


def test_share_uses_retail_units_and_latest_flag_skips_excluded_month(build):
    grain = build.farmer_share_monthly.where("staple = 'Grain'")
    assert rows(
        grain, "month", "farmer_share", "trader_cut", "store_cut", "is_latest"
    ) == [
        (date(2018, 1, 1), 20 / 40, 5, 15, False),
        (date(2018, 2, 1), 20 / 60, None, None, False),
        (date(2024, 6, 1), 30 / 90, None, None, False),
        (date(2025, 6, 1), 60 / 150, 30, 60, True),
    ]


def test_quarter_requires_all_three_months(build):
    carp = build.farmer_share_monthly.where("staple = 'Carp'")
    actual = rows(
        carp, "month", "months_in_period", "retail_price", "wholesale_released_at"
    )
    assert actual == [(date(2025, 1, 1), 3, 30, None)]


def test_verdict_compares_gap_growth_to_inflation_over_same_period(build):
    (grain,) = build.food_verdicts.collect()
    assert (grain.now_start, grain.now_end) == (date(2024, 7, 1), date(2025, 6, 1))
    assert (grain.middle_then, grain.middle_now, grain.middle_change) == (30, 90, 2)
    assert (grain.cpi_change, grain.diesel_change, grain.verdict) == (
        1,
        None,
        "suspicious",
    )
    assert (grain.trader_part_then, grain.store_part_now) == (12.5, 40)


def test_gap_exactly_at_verdict_margin_is_cleared(build):
    pass_through_df = inflation.pass_through(
        build.real_prices, build.settings.move_threshold
    )
    inputs = (
        build.then_now_averages,
        build.cpi_changes,
        pass_through_df,
        build.tables["staples"],
    )
    verdicts_df = verdicts.food_verdicts(
        *inputs, replace(build.settings, verdict_margin=1.0)
    )
    assert rows(verdicts_df, "verdict") == [("cleared",)]


def test_pass_through_uses_base_year_real_prices(build):
    (grain,) = build.food_verdicts.collect()
    assert (grain.up_months, grain.up_pass_through) == (
        1,
        approx((75 - 60) / (30 - 20)),
    )
    assert (grain.down_months, grain.down_pass_through) == (0, None)


def test_pass_through_is_ratio_of_sums_over_changes_above_threshold(spark):
    prices_2025 = {
        1: (200.0, 310.0),
        2: (150.0, 350.0),
        3: (125.0, 999.0),
        4: (50.0, 290.0),
    }
    prices = [("x", "y", date(2024, month, 1), 100.0, 300.0) for month in prices_2025]
    prices += [
        ("x", "y", date(2025, month, 1), *pair) for month, pair in prices_2025.items()
    ]
    schema = "geo_code string, staple string, month date, real_farm double, real_store double"
    result_df = inflation.pass_through(
        table(spark, schema, *prices), move_threshold=0.25
    )
    assert rows(result_df) == [("x", "y", 2, 60 / 150, 1, 10 / 50)]


def test_growth_includes_change_only_staples(build):
    actual = rows(
        build.growth_since_2018, "staple", "change_only", "farm_change", "store_change"
    )
    assert actual == [("Chop", True, approx(0.2), 0.5), ("Grain", False, 2, 2)]


def test_yearly_change_requires_price_exactly_one_year_earlier(build):
    actual = rows(
        build.price_changes_yearly, "staple", "month", "farm_change", "store_change"
    )
    assert actual == [("Grain", date(2025, 6, 1), 1, approx(2 / 3))]


def test_baseline_band_trims_lowest_and_highest_year(build):
    baseline = {row.calendar_month: row for row in build.seasonal_baseline.collect()}
    assert {row.staple for row in baseline.values()} == {"Leek"}
    january, february = baseline[1], baseline[2]
    assert (january.years_used, january.price_level, january.swing) == (
        6,
        100,
        approx(0.5),
    )
    assert (january.usual_low, january.usual_median, january.usual_high) == approx(
        (110, 125, 140)
    )
    assert (january.recent_month, january.recent_price) == (date(2024, 1, 1), 100)
    assert (february.recent_month, february.recent_price) == (date(2023, 2, 1), 60)
