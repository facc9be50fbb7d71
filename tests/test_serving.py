"""Tests for the serving layer, using synthetic marts and hand-computed expected values."""

from __future__ import annotations

from datetime import date

import pytest

from pricetrail.serving import baskets, charts, claims, rankings, seasons, split
from pricetrail.sources.tables import SCHEMAS
from tests.support.office import NATION, NORTH, SOUTH
from tests.support.results import rows, table

APRIL, MAY, JUNE = (date(2025, month, 1) for month in (4, 5, 6))


@pytest.fixture
def shares(spark):
    prices = table(
        spark,
        """geo_code string, staple string, month date, months_in_period int, is_latest boolean,
           farmgate_equivalent double, wholesale_price double, retail_price double""",
        (NATION, "Bean", MAY, 1, False, 20.0, 30.0, 80.0),
        (NATION, "Bean", JUNE, 1, True, 40.0, 50.0, 80.0),
        (NATION, "Leek", MAY, 1, False, 12.0, None, 16.0),
        (NATION, "Leek", JUNE, 1, True, 8.0, None, 16.0),
        (NATION, "Carp", APRIL, 3, True, 2.5, 2.0, 10.0),
        (NORTH, "Bean", APRIL, 1, False, 10.0, None, 40.0),
        (NORTH, "Bean", MAY, 1, True, 50.0, 45.0, 40.0),
        (NORTH, "Leek", JUNE, 1, True, 8.0, None, 16.0),
        (SOUTH, "Leek", MAY, 1, False, 50.4, None, 100.0),
        (SOUTH, "Leek", JUNE, 1, True, 50.0, None, 100.0),
    )
    return prices.selectExpr(
        "*",
        "farmgate_equivalent / retail_price AS farmer_share",
        "wholesale_price - farmgate_equivalent AS trader_cut",
        "retail_price - wholesale_price AS store_cut",
    )


def test_trader_and_store_shares_split_remainder_and_are_non_negative(shares):
    result_df = split.price_split(shares).where(f"geo_code <> '{SOUTH}'")
    assert rows(
        result_df, "geo_code", "position", "staple", "farmer", "traders", "stores"
    ) == [
        (NATION, 1, "Carp", 25, 0, 75),
        (NATION, 2, "Bean", 50, 12.5, 37.5),
        (NATION, 3, "Leek", 50, None, None),
        (NORTH, 1, "Leek", 50, None, None),
        (NORTH, 2, "Bean", 125, 0, 0),
    ]


def test_typical_split_sums_to_100_after_rounding(shares):
    assert rows(split.typical_split(shares))[0] == (
        NATION,
        2,
        37.5,
        6.25,
        56.25,
        38,
        6,
        56,
    )


def test_largest_share_change_is_in_latest_month_per_region_and_nonzero_after_rounding(
    shares,
):
    assert rows(split.newest_move(shares)) == [(NATION, "Bean", JUNE, MAY, 50, 25)]


def test_episode_gap_is_computed_from_rounded_prices(shares):
    lows = charts.episode_low(charts.episode(shares, APRIL, JUNE))
    assert rows(lows, "staple", "low_month", "low_farm", "low_gap", "first_farmer") == [
        ("Bean", MAY, 20, 60, 25),
        ("Carp", APRIL, 2, 8, 25),
        ("Leek", JUNE, 8, 8, 75),
    ]


def test_receipt_row_and_column_totals_reconcile(spark, shares):
    purchases = [
        ("Bean", 0.25),
        ("Carp", 1.0),
        ("Leek", 1.0),
        ("bean", 1.0),
        ("Bean", -1.0),
    ]
    lines = [
        (7, line_no, name, name, quantity, False)
        for line_no, (name, quantity) in enumerate(purchases, 1)
    ]
    basket = table(spark, SCHEMAS["basket_lines"], *lines, lines[0])
    receipt = baskets.basket_receipts(basket, shares)
    assert rows(receipt, "line_no", "item", "pay", "farmer", "traders", "stores") == [
        (0, "Total", 30, 13, 2, 15),
        (1, "Bean", 20, 10, 3, 7),
        (2, "Carp", 10, 3, -1, 8),
    ]
    summary = baskets.basket_summary(basket, shares)
    assert rows(summary) == [(7, 2, 30, 17, 17 * 52 / 12, JUNE, 1, 1)]


def test_outran_flag_compares_rounded_percentages(spark):
    schema = (
        "staple string, change_only boolean, farm_change double, store_change double"
    )
    growth = table(
        spark, schema, ("Near", False, 0.301, 0.304), ("Far", False, -0.1, 0.2)
    )
    ranked_df = rankings.rank_by_growth_gap(growth)
    assert rows(ranked_df, "position", "staple", "outran") == [
        (1, "Far", True),
        (2, "Near", False),
    ]


def test_pass_through_ranking_requires_minimum_up_and_down_months(spark):
    verdicts = table(
        spark,
        """staple string, up_months bigint, up_pass_through double,
           down_months bigint, down_pass_through double""",
        ("Sticky", 6, 1.0, 6, 0.25),
        ("Even", 9, 0.25, 9, 0.25),
        ("Rare", 5, 1.0, 20, 0.0),
    )
    ranked_df = rankings.rank_by_pass_through(verdicts)
    assert rows(ranked_df, "position", "staple", "up") == [
        (1, "Even", 2.5),
        (2, "Sticky", 10),
    ]
    assert rows(rankings.up_down_summary(verdicts)) == [(2, 1, False, 6.25, 2.5, 2)]


def test_seasonality_label_is_consistent_with_displayed_prices(spark):
    cases = {"dear": 31.0, "dear by cents": 30.4, "cheap by cents": 9.99, "flat": 99.0}
    baseline = table(
        spark, "staple string, recent_price double", *cases.items()
    ).selectExpr(
        "*",
        "if(staple = 'flat', 0.049D, 0.05D) AS swing",
        "6 AS calendar_month",
        "1D AS ratio_median",
        "10D AS usual_low",
        "29.6D AS usual_high",
        f"DATE '{JUNE}' AS latest_month",
        "latest_month AS recent_month",
    )
    assert rows(
        seasons.season_reading(baseline), "staple", "shown_price", "reading"
    ) == [
        ("cheap by cents", 9.99, "lower"),
        ("dear", 31, "higher"),
        ("dear by cents", 30, "usual"),
        ("flat", None, "barely_changes"),
    ]


def test_claims_match_by_name_or_category_without_duplicates(spark):
    staples = table(
        spark, "staple string, category string", ("Fish", "Fish"), ("Eel", "Fish")
    )
    claims_df = table(
        spark,
        "claim_id bigint, staple string, source_date date",
        (1, "Eel", None),
        (2, "Fish", MAY),
        (3, None, JUNE),
    ).selectExpr(
        "*", "'alibi' AS claim_role", "'weather' AS suspect", "'research' AS stage"
    )
    result_df = claims.claims_for_staples(staples, claims_df)
    assert rows(result_df, "staple", "position", "claim_id", "matched_on") == [
        ("Eel", 1, 2, "category"),
        ("Eel", 2, 1, "staple"),
        ("Fish", 1, 2, "staple"),
    ]
