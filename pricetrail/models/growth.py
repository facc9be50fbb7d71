"""National farmgate and retail price growth, year over year and since the base year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from pricetrail.functions.amounts import relative_change
from pricetrail.functions.periods import MONTHS_IN_YEAR
from pricetrail.models.spans import Spans
from pricetrail.models.staples import PRODUCT_LABEL_COLUMNS
from pricetrail.operators.combine import union_all
from pricetrail.operators.offsets import with_month_lag

FOOD_KEY = ["staple", "change_only"]


def pooled_series(national_shares: DataFrame, change_only: DataFrame) -> DataFrame:
    """Union all national ``farm`` and ``store`` series. A staple may appear in both inputs."""
    with_share = national_shares.selectExpr(
        "staple",
        "false AS change_only",
        "month",
        "months_in_period",
        "farmgate_equivalent AS farm",
        "retail_price AS store",
    )
    without_share = change_only.selectExpr(
        "*", "true AS change_only", "1 AS months_in_period"
    )
    return union_all([with_share, without_share])


def price_changes_yearly(prices: DataFrame) -> DataFrame:
    """Compute year-over-year changes for the latest month or quarter, dropping stale series."""
    # Safe to broadcast: one row for monthly series and one for quarterly series.
    latest = broadcast(
        prices.groupBy("months_in_period").agg(F.max("month").alias("newest"))
    )
    endpoints = prices.join(latest, "months_in_period").where(
        "month IN (newest, add_months(newest, -12))"
    )
    lagged = with_month_lag(
        endpoints,
        FOOD_KEY,
        MONTHS_IN_YEAR,
        farm_year_ago="farm",
        store_year_ago="store",
    )
    return lagged.where("farm_year_ago IS NOT NULL").selectExpr(
        *FOOD_KEY,
        "month",
        "add_months(month, -12) AS month_year_ago",
        "farm_year_ago",
        "farm AS farm_now",
        "store_year_ago",
        "store AS store_now",
        f"{relative_change('farm', 'farm_year_ago')} AS farm_change",
        f"{relative_change('store', 'store_year_ago')} AS store_change",
        "months_in_period",
        *PRODUCT_LABEL_COLUMNS,
    )


def growth_since_base_year(
    prices: DataFrame, cpi_changes: DataFrame, spans: Spans, group: str
) -> DataFrame:
    """Compute farmgate and retail growth since the base year, with one CPI group's inflation."""
    inflation = (
        cpi_changes.where(col("commodity") == group).select("cpi_change").scalar()
    )
    span_prices = prices.where(f"{spans.covers('then')} OR {spans.covers('now')}")
    # Sum in month order so identical prices give identical growth and rankings preserve ties.
    sorted_prices = span_prices.repartition(*FOOD_KEY).sortWithinPartitions("month")
    mean_exprs = [*spans.means("farm"), *spans.means("store")]
    means = sorted_prices.groupBy(*FOOD_KEY).agg(*map(expr, mean_exprs))
    growth = means.where("farm_then IS NOT NULL AND farm_now IS NOT NULL").selectExpr(
        *FOOD_KEY,
        f"{spans.bounds['now_start']} AS now_start",
        f"{spans.bounds['now_end']} AS now_end",
        "farm_then",
        "farm_now",
        "store_then",
        "store_now",
        f"{relative_change('farm_now', 'farm_then')} AS farm_change",
        f"{relative_change('store_now', 'store_then')} AS store_change",
    )
    return growth.withColumn("cpi_change", inflation)
