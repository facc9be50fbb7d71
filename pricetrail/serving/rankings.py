"""Rank foods by store versus farm price growth and by price pass-through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, least, when

from pricetrail.functions.amounts import round_to_int, round_to_percent
from pricetrail.models.growth import FOOD_KEY
from pricetrail.operators.combine import combine_single_rows
from pricetrail.operators.ranking import exact_medians, with_row_number
from pricetrail.sources.scratch import checkpointed

# Pass-through is reported per farm price change of this size.
EXAMPLE_FARM_CHANGE = 10

# With fewer large price changes than this in either direction, pass-through is mostly noise.
MIN_CHANGE_MONTHS = 6


def store_grew_more_sql(store_change: str, farm_change: str) -> str:
    """Return SQL that tests if store growth exceeds farm growth, using displayed whole percents."""
    return f"({round_to_percent(store_change)} > {round_to_percent(farm_change)})"


def rank_by_growth_gap(growth: DataFrame) -> DataFrame:
    """Rank foods by store price growth minus farm price growth, largest first."""
    growth_gaps = growth.selectExpr(
        *FOOD_KEY,
        "farm_change",
        "store_change",
        "store_change - farm_change AS store_lead",
        f"{round_to_percent('farm_change')} AS farm_percent",
        f"{round_to_percent('store_change')} AS store_percent",
        f"{store_grew_more_sql('store_change', 'farm_change')} AS outran",
    )
    return with_row_number(growth_gaps, [desc("store_lead"), *FOOD_KEY])


def with_pass_through(
    verdicts: DataFrame, min_months: int = MIN_CHANGE_MONTHS
) -> DataFrame:
    """Add ``up`` and ``down``, the store price change per ``EXAMPLE_FARM_CHANGE``.

    Both are null if either direction has fewer than ``min_months`` observations.
    """
    has_enough_months = least("up_months", "down_months") >= min_months
    return verdicts.withColumns(
        {
            direction: when(
                has_enough_months,
                col(f"{direction}_pass_through") * EXAMPLE_FARM_CHANGE,
            )
            for direction in ("up", "down")
        }
    )


def rank_by_pass_through(
    verdicts: DataFrame, min_months: int = MIN_CHANGE_MONTHS
) -> DataFrame:
    """Rank staples by pass-through of farm price decreases, lowest first."""
    return with_row_number(
        _select_pass_through(verdicts, min_months), ["down", "staple"]
    )


def up_down_summary(
    verdicts: DataFrame, min_months: int = MIN_CHANGE_MONTHS
) -> DataFrame:
    """Return one row with median pass-through and the number of foods where ``down < up``."""
    pass_through = checkpointed(_select_pass_through(verdicts, min_months))
    counts = pass_through.selectExpr(
        "count(*) AS foods", "count_if(down < up) AS slower_down"
    )
    return combine_single_rows(
        counts, exact_medians(pass_through, ["up", "down"])
    ).selectExpr(
        "foods",
        "slower_down",
        "2 * slower_down > foods AS most_slower",
        "up AS median_up",
        "down AS median_down",
        f"{round_to_int('down')} AS drop_save",
    )


def _select_pass_through(verdicts: DataFrame, min_months: int) -> DataFrame:
    pass_through = with_pass_through(verdicts, min_months).where(
        "up IS NOT NULL AND down IS NOT NULL"
    )
    return pass_through.select("staple", "up", "down", "up_months", "down_months")
