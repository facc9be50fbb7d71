"""Backtest the usual seasonal price range against historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, expr, sort_array

from pricetrail.functions.amounts import exceeds_with_tolerance
from pricetrail.models.seasons import usual_band


def usual_range_backtest(seasonal_index: DataFrame, min_years: int) -> DataFrame:
    """Count, per staple, how often a ratio fell outside the band computed from prior years only.

    ``seasonal_error`` is the mean absolute error of the band's median. ``flat_error`` is that of a
    non-seasonal baseline; if it is no larger, the staple's seasonality has no predictive value.
    """
    prior_years_window = (
        Window.partitionBy("staple", "calendar_month")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_ratios = sort_array(collect_list("ratio").over(prior_years_window))
    history_df = seasonal_index.withColumn("earlier", prior_ratios)
    evaluated_df = history_df.where(f"size(earlier) >= {min_years}").selectExpr(
        "*",
        f"{usual_band('earlier')} AS band",
        f"{exceeds_with_tolerance('ratio', 'band.high')} AS is_higher",
        f"{exceeds_with_tolerance('band.low', 'ratio')} AS is_lower",
    )
    return evaluated_df.groupBy("staple").agg(
        expr("count(*) AS tested"),
        expr("count_if(is_higher) AS higher"),
        expr("count_if(is_lower) AS lower"),
        expr("count_if(NOT is_higher AND NOT is_lower) AS usual"),
        expr("avg(abs(ratio - band.median)) AS seasonal_error"),
        expr("avg(abs(ratio - 1)) AS flat_error"),
    )
