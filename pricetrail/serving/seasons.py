"""Compare each staple's recent prices with its seasonal baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    bround,
    col,
    expr,
    monthname,
    rint,
    row_number,
    struct,
    when,
)

# A staple whose baseline price varies by less than this over the year is treated as non-seasonal.
MIN_SEASONAL_AMPLITUDE = 0.05

# Prices at or above this threshold are displayed as whole numbers, lower ones with two decimals.
WHOLE_PRICE_THRESHOLD = 20


def last_year_vs_baseline(baseline: DataFrame) -> DataFrame:
    """Return each staple's last twelve months with their baseline ranges, numbered oldest first."""
    oldest_first = Window.partitionBy("staple").orderBy("recent_month")
    return baseline.where("usual_low IS NOT NULL").select(
        "staple",
        "calendar_month",
        row_number().over(oldest_first).cast("bigint").alias("position"),
        monthname("recent_month").alias("label"),
        "recent_month",
        "recent_price",
        "usual_low",
        "usual_high",
    )


def season_reading(
    baseline: DataFrame, min_amplitude: float = MIN_SEASONAL_AMPLITUDE
) -> DataFrame:
    """Find each staple's cheapest and most expensive months and classify its latest price.

    The price and baseline range are compared after rounding, so ``reading`` always agrees with
    the displayed values.
    """
    is_seasonal = col("swing") >= min_amplitude
    is_comparable = is_seasonal & expr(
        "recent_month = latest_month AND usual_low IS NOT NULL"
    )
    median_ratio = col("ratio_median")

    def first_month_by(sort_key: Column) -> Column:
        return F.min(when(is_seasonal, struct(sort_key, "calendar_month")))[
            "calendar_month"
        ]

    def get_display_price(price_col: str) -> Column:
        price = F.max(when(is_comparable, col(price_col)))
        return when(price >= WHOLE_PRICE_THRESHOLD, rint(price)).otherwise(
            bround(price, 2)
        )

    summary = baseline.groupBy("staple").agg(
        F.max("latest_month").alias("latest_month"),
        first_month_by(median_ratio).alias("cheapest_month"),
        first_month_by(-median_ratio).alias("dearest_month"),
        get_display_price("recent_price").alias("shown_price"),
        get_display_price("usual_low").alias("shown_low"),
        get_display_price("usual_high").alias("shown_high"),
        bool_or(is_seasonal).alias("seasonal"),
    )
    classification = expr("""
        CASE
            WHEN NOT seasonal THEN 'barely_changes'
            WHEN shown_price > shown_high THEN 'higher'
            WHEN shown_price < shown_low THEN 'lower'
            WHEN shown_price IS NOT NULL THEN 'usual'
        END""")
    return summary.withColumn("reading", classification).drop("seasonal")
