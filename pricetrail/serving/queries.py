"""Report queries over a folder of input tables.

If ``lake`` is given, each query reads the marts published there. Otherwise, it first builds the
marts it needs from the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.plans.build import Build, PublishedBuild
from pricetrail.serving import (
    baskets,
    cards,
    charts,
    claims,
    headlines,
    rankings,
    seasons,
    split,
)
from pricetrail.serving.headlines import Crisis
from pricetrail.sources.scratch import checkpointed
from pricetrail.sources.tables import Tables


def price_split(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Return the latest percentage split of the store price for each staple and location."""
    return split.price_split(_resolve_build(spark, folder, lake).shares)


def typical_split(
    spark: SparkSession, folder: str, lake: str | None = None
) -> DataFrame:
    """Return each location's mean percentage split, also as integers that preserve the total."""
    return split.typical_split(_resolve_build(spark, folder, lake).shares)


def median_parts(
    spark: SparkSession, folder: str, lake: str | None = None
) -> DataFrame:
    """Compare the current median trader and store shares with those of the base year."""
    return split.median_parts(_resolve_build(spark, folder, lake).then_now_averages)


def newest_move(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Return the largest change in farmer share in each location's latest month."""
    return split.newest_move(_resolve_build(spark, folder, lake).shares)


def store_outran_farm(
    spark: SparkSession, folder: str, lake: str | None = None
) -> DataFrame:
    """Rank foods by store price growth minus farm price growth, largest first."""
    return rankings.rank_by_growth_gap(
        _resolve_build(spark, folder, lake).growth_since_2018
    )


def up_and_down(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Rank staples by the store price drop per farm price drop of 10, smallest first."""
    return rankings.rank_by_pass_through(
        _resolve_build(spark, folder, lake).food_verdicts
    )


def up_down_summary(
    spark: SparkSession, folder: str, lake: str | None = None
) -> DataFrame:
    """Compare how farm price increases and decreases pass through to store prices."""
    return rankings.up_down_summary(_resolve_build(spark, folder, lake).food_verdicts)


def national_series(
    spark: SparkSession, folder: str, lake: str | None = None
) -> DataFrame:
    """Return each staple's national farm, wholesale and store prices in long format for charts."""
    return charts.national_series(_resolve_build(spark, folder, lake).national_shares)


def recent_shares(
    spark: SparkSession, folder: str, lake: str | None = None
) -> DataFrame:
    """Return the twelve most recent national farmer shares for each staple."""
    return charts.recent_shares(_resolve_build(spark, folder, lake).national_shares)


def change_from_2018(
    spark: SparkSession, folder: str, lake: str | None = None
) -> DataFrame:
    """Return change-only foods' farm and store price changes relative to their 2018 means."""
    marts = _resolve_build(spark, folder, lake)
    return charts.change_from_base_year(
        marts.change_only_monthly, marts.settings.base_year
    )


def crisis_episode(
    spark: SparkSession, folder: str, lake: str | None = None, crisis: Crisis = Crisis()
) -> DataFrame:
    """Return national prices and the farm-to-store gap during a price crisis."""
    shares = _resolve_build(spark, folder, lake).national_shares
    return charts.episode(shares, crisis.first_month, crisis.last_month)


def episode_low(
    spark: SparkSession, folder: str, lake: str | None = None, crisis: Crisis = Crisis()
) -> DataFrame:
    """Return each staple's lowest farm price during a crisis, with values rounded for display."""
    return charts.episode_low(crisis_episode(spark, folder, lake, crisis))


def usual_year(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Return each staple's last twelve months of prices with their seasonal baseline ranges."""
    return seasons.last_year_vs_baseline(
        _resolve_build(spark, folder, lake).seasonal_baseline
    )


def season_reading(
    spark: SparkSession, folder: str, lake: str | None = None
) -> DataFrame:
    """Find each staple's cheapest and most expensive months and classify its latest price."""
    return seasons.season_reading(_resolve_build(spark, folder, lake).seasonal_baseline)


def food_cards(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Return each staple's card: latest prices, margins, verdict, pass-through and farmer share."""
    marts = _resolve_build(spark, folder, lake)
    return cards.food_cards(verdicts=marts.food_verdicts, shares=marts.stored_shares)


def change_only_cards(
    spark: SparkSession, folder: str, lake: str | None = None
) -> DataFrame:
    """Return each change-only food's card: latest farm and store prices and their changes."""
    marts = _resolve_build(spark, folder, lake)
    return cards.change_only_cards(
        marts.change_only_monthly, marts.price_changes_yearly, marts.settings.base_year
    )


def basket_choices(
    spark: SparkSession, folder: str, lake: str | None = None
) -> DataFrame:
    """List the items that can be added to a basket, starting with the example basket."""
    marts = _resolve_build(spark, folder, lake)
    return baskets.basket_choices(
        marts.tables["basket_lines"], marts.national_shares, marts.tables["staples"]
    )


def basket_receipts(
    spark: SparkSession, folder: str, lake: str | None = None
) -> DataFrame:
    """Return a receipt per basket, with each line split among farmer, traders and stores."""
    marts = _resolve_build(spark, folder, lake)
    return baskets.basket_receipts(marts.tables["basket_lines"], marts.national_shares)


def basket_summary(
    spark: SparkSession, folder: str, lake: str | None = None
) -> DataFrame:
    """Summarize how much of each weekly basket's cost goes to traders and stores."""
    marts = _resolve_build(spark, folder, lake)
    return baskets.basket_summary(marts.tables["basket_lines"], marts.national_shares)


def basket_other_periods(
    spark: SparkSession, folder: str, lake: str | None = None
) -> DataFrame:
    """Return the items priced outside their basket's most common period."""
    marts = _resolve_build(spark, folder, lake)
    return baskets.basket_other_periods(
        marts.tables["basket_lines"], marts.national_shares
    )


def short_version(
    spark: SparkSession, folder: str, lake: str | None = None, crisis: Crisis = Crisis()
) -> DataFrame:
    """Return the twelve headline metrics in one row."""
    marts = _resolve_build(spark, folder, lake)
    verdicts = checkpointed(marts.food_verdicts)
    return headlines.short_version(
        marts.stored_shares, verdicts, marts.growth_since_2018, crisis
    )


def mart_summary(
    spark: SparkSession, folder: str, lake: str | None = None
) -> DataFrame:
    """Summarize mart freshness and the number of foods covered."""
    marts = _resolve_build(spark, folder, lake).prepare("shares", "growth_since_2018")
    return headlines.mart_summary(marts["shares"], marts["growth_since_2018"])


def claims_for_staples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the public claims about each staple or its category, numbered newest first."""
    tables = Tables(spark, folder)
    return claims.claims_for_staples(tables["staples"], tables["public_claims"])


def fines_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the fines against suspects recorded in the public claims."""
    return claims.fines_total(Tables(spark, folder)["public_claims"])


def _resolve_build(spark: SparkSession, folder: str, lake: str | None) -> Build:
    tables = Tables(spark, folder)
    return Build(tables) if lake is None else PublishedBuild(tables, lake)
