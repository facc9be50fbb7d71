"""Build the reader-facing summary card for each food."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricetrail.functions.amounts import clip, comparison_label, round_to_percent
from pricetrail.operators.offsets import full_series_window
from pricetrail.serving.charts import with_base_year_change
from pricetrail.serving.rankings import store_grew_more_sql, with_pass_through
from pricetrail.serving.split import latest_national, typical_split

_CHANGE_COLUMNS = ["farm_year", "store_year", "farm_since", "store_since"]


def food_cards(shares: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Combine each verdict with latest prices, pass-through and farmer share versus the mean.

    Without a wholesale price, a single ``gap`` replaces the separate trader and store margins.
    """
    latest = latest_national(shares)
    mean_share = typical_split(latest).select("farmer_whole").scalar()
    comparison = comparison_label(
        "farmer_whole", "typical_whole", above="more", equal="about", below="less"
    )
    cards = (
        with_pass_through(verdicts)
        .join(latest, "staple")
        .withColumn("typical_whole", mean_share)
    )
    return cards.selectExpr(
        "staple",
        "month",
        "months_in_period",
        "retail_price",
        "farmgate_equivalent",
        "trader_cut",
        "store_cut",
        f"if(wholesale_price IS NULL, {clip('price_gap', '0')}, NULL) AS gap",
        "verdict",
        "middle_change",
        "cpi_change",
        "up",
        "down",
        f"{round_to_percent('farmer_share')} AS farmer_whole",
        "typical_whole",
        f"{comparison} AS compared",
    )


def change_only_cards(
    change_only: DataFrame, yearly_changes: DataFrame, base_year: int
) -> DataFrame:
    """Return each change-only food's latest prices with year-over-year and base-year changes."""
    latest = (
        with_base_year_change(change_only, base_year)
        .selectExpr("*", f"max(month) {full_series_window('staple')} AS latest_month")
        .where("month = latest_month")
    )
    yoy_changes = yearly_changes.where("change_only").selectExpr(
        "staple", "farm_change AS farm_year", "store_change AS store_year"
    )
    return latest.join(yoy_changes, "staple", "left").selectExpr(
        "staple",
        "month",
        "farm",
        "store",
        *_CHANGE_COLUMNS,
        *(f"{change_label_sql(name)} AS {name}_move" for name in _CHANGE_COLUMNS),
        f"{store_grew_more_sql('store_since', 'farm_since')} AS store_outran",
    )


def change_label_sql(change: str) -> str:
    """Return SQL that labels a change as rose, flat or fell, using the displayed whole percent."""
    return comparison_label(
        round_to_percent(change), "0", above="rose", equal="flat", below="fell"
    )
