"""Reshape national price series for charts and captions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct

from pricetrail.functions.amounts import relative_change, clip, round_to_int
from pricetrail.functions.places import IS_NATIONAL
from pricetrail.operators.offsets import full_series_window


def national_series(shares: DataFrame) -> DataFrame:
    """Unpivot national prices to long format without expanding quarters or filling gaps."""
    series_cols = {
        "Farm": "farmgate_equivalent",
        "Wholesale": "wholesale_price",
        "Store": "retail_price",
    }
    return _unpivot_series(shares.where(IS_NATIONAL), series_cols, "price").where(
        "price IS NOT NULL"
    )


def recent_shares(shares: DataFrame, periods: int = 12) -> DataFrame:
    """Return each staple's most recent national farmer shares, numbered newest first."""
    newest_first = Window.partitionBy("staple").orderBy(desc("month"))
    ranked = shares.where(IS_NATIONAL).select(
        "staple",
        "month",
        "farmer_share",
        row_number().over(newest_first).alias("position"),
    )
    position = col("position")
    return ranked.where(position <= periods).withColumn(
        "position", position.cast("bigint")
    )


def with_base_year_change(change_only: DataFrame, base_year: int) -> DataFrame:
    """Add ``farm_since`` and ``store_since``, the relative changes from each base-year mean."""

    def change_sql(price_col: str) -> str:
        base_mean = f"avg(if(year(month) = {base_year}, {price_col}, NULL)) {full_series_window('staple')}"
        return f"{relative_change(price_col, base_mean)} AS {price_col}_since"

    return change_only.selectExpr("*", change_sql("farm"), change_sql("store"))


def change_from_base_year(change_only: DataFrame, base_year: int) -> DataFrame:
    """Return change-only foods' farm and store price changes from the base year in long format."""
    changes = with_base_year_change(change_only, base_year)
    return _unpivot_series(
        changes, {"Farm": "farm_since", "Store": "store_since"}, "change"
    )


def episode(shares: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """Return national prices, farmer percentage and price gap for an inclusive month range."""
    shares_in_range = shares.where(IS_NATIONAL).where(
        col("month").between(first_month, last_month)
    )
    return shares_in_range.selectExpr(
        "staple",
        "month",
        "farmgate_equivalent AS farm",
        "wholesale_price AS wholesale",
        "retail_price AS store",
        "farmer_share * 100 AS farmer",
        f"{clip('store - farm', '0')} AS gap",
    )


def episode_low(episode_prices: DataFrame) -> DataFrame:
    """Compare each staple's month of lowest farm price in an :func:`episode` with its first month.

    The gap is the difference of the rounded prices, so that the figures in a caption add up.
    """
    low_and_first = episode_prices.groupBy("staple").agg(
        F.min(struct("farm", "month", "store", "farmer")).alias("low"),
        F.min(struct("month", "farmer")).alias("first"),
    )
    return low_and_first.selectExpr(
        "staple",
        "low.month AS low_month",
        f"{round_to_int('low.farm')} AS low_farm",
        f"{round_to_int('low.store')} AS low_store",
        f"{round_to_int('low.farmer')} AS low_farmer",
        "low_store - low_farm AS low_gap",
        "first.month AS first_month",
        f"{round_to_int('first.farmer')} AS first_farmer",
    )


def _unpivot_series(
    df: DataFrame, series_cols: dict[str, str], value_col: str
) -> DataFrame:
    columns = [col(column).alias(label) for label, column in series_cols.items()]
    return df.unpivot(["staple", "month"], columns, "series", value_col)
