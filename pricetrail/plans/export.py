"""Dashboard datasets, exported from a lake's published marts.

The export never reads a snapshot, so after a blocked build it still serves the last good data.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pricetrail.concurrency import run_concurrently
from pricetrail.operators.combine import summary_frame
from pricetrail.plans.build import PublishedBuild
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
from pricetrail.sources.editions import EditionStore

_CRISIS = headlines.Crisis()


class Dataset(NamedTuple):
    """A dataset's control-total column, used to spot changes, and the function that builds it."""

    measure: str
    rows: Callable[[PublishedBuild], DataFrame]


DATASETS = {
    "price_split": Dataset(
        "farmer", lambda marts: split.price_split(marts.latest_shares)
    ),
    "typical_split": Dataset(
        "traders", lambda marts: split.typical_split(marts.latest_shares)
    ),
    "median_parts": Dataset("trader_part_now", lambda marts: marts.median_parts),
    "store_outran_farm": Dataset(
        "store_lead", lambda marts: rankings.rank_by_growth_gap(marts.growth_since_2018)
    ),
    "up_down_summary": Dataset("median_down", lambda marts: marts.up_down_summary),
    "newest_move": Dataset(
        "share_now",
        lambda marts: split.newest_move(
            split.filter_recent_months(marts.shares, marts.latest_shares)
        ),
    ),
    "national_series": Dataset(
        "price", lambda marts: charts.national_series(marts.national_shares)
    ),
    "crisis_episode": Dataset(
        "gap",
        lambda marts: charts.episode(
            marts.national_shares, _CRISIS.first_month, _CRISIS.last_month
        ),
    ),
    "change_from_2018": Dataset(
        "change",
        lambda marts: charts.change_from_base_year(
            marts.change_only_monthly, marts.settings.base_year
        ),
    ),
    "usual_year": Dataset(
        "usual_high",
        lambda marts: seasons.last_year_vs_baseline(marts.seasonal_baseline),
    ),
    "season_reading": Dataset(
        "shown_price", lambda marts: seasons.season_reading(marts.seasonal_baseline)
    ),
    "food_cards": Dataset(
        "middle_change",
        lambda marts: cards.food_cards(
            verdicts=marts.food_verdicts, shares=marts.latest_shares
        ),
    ),
    "change_only_cards": Dataset(
        "store_year",
        lambda marts: cards.change_only_cards(
            marts.change_only_monthly,
            marts.price_changes_yearly,
            marts.settings.base_year,
        ),
    ),
    "basket_receipts": Dataset(
        "traders",
        lambda marts: baskets.basket_receipts(
            marts.tables["basket_lines"], marts.latest_shares
        ),
    ),
    "fines_total": Dataset(
        "total_fine", lambda marts: claims.fines_total(marts.tables["public_claims"])
    ),
    "short_version": Dataset(
        "farmer",
        lambda marts: headlines.short_version(
            marts.national_shares,
            marts.food_verdicts,
            marts.growth_since_2018,
            _CRISIS,
            latest=marts.latest_shares,
            medians={"parts": marts.median_parts, "moves": marts.up_down_summary},
        ),
    ),
    "mart_summary": Dataset(
        "foods",
        lambda marts: headlines.mart_summary(marts.shares, marts.growth_since_2018),
    ),
}


def export_datasets(marts: PublishedBuild, folder: str) -> None:
    """Export all datasets, replacing the previous export. Read them with :class:`EditionStore`.

    Raises:
        FileNotFoundError: If the lake has no published marts.
    """
    spark = marts.tables.spark
    builders = {
        name: partial(dataset.rows, marts) for name, dataset in DATASETS.items()
    }
    EditionStore(spark, folder).publish(run_concurrently(spark, builders))


def describe_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's row count and sum of absolute measure values, or nulls if missing."""
    store = EditionStore(spark, folder)
    versions = store.versions()

    def get_stats(name: str) -> tuple[int, float | None]:
        abs_sum_expr = f"sum(abs(double({DATASETS[name].measure})))"
        return tuple(
            store.read(name, versions).selectExpr("count(*)", abs_sum_expr).first()
        )

    stats = run_concurrently(
        spark, {x: partial(get_stats, x) for x in DATASETS if x in versions}
    )
    rows = [(name, *stats.get(name, (None, None))) for name in DATASETS]
    return summary_frame(
        spark, rows, "dataset string, row_count bigint, measure_sum double"
    )
