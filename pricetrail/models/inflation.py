"""CPI inflation, real (base-year) prices and farm-to-retail price pass-through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, expr

from pricetrail.functions.amounts import relative_change
from pricetrail.functions.periods import MONTHS_IN_YEAR
from pricetrail.models.chains import SERIES_KEY
from pricetrail.models.spans import Spans
from pricetrail.models.staples import PRICE_KEY
from pricetrail.operators.offsets import with_month_lag


def cpi_changes(cpi: DataFrame, spans: Spans) -> DataFrame:
    """Compute each CPI group's mean in both spans and the relative change between them."""
    means = cpi.groupBy("commodity").agg(*map(expr, spans.means("cpi")))
    return means.selectExpr(
        "*", f"{relative_change('cpi_now', 'cpi_then')} AS cpi_change"
    )


def real_prices(shares: DataFrame, cpi: DataFrame, group: str) -> DataFrame:
    """Deflate monthly farmgate and retail prices by one CPI group, dropping months with no CPI."""
    deflator = (
        cpi.where(col("commodity") == group)
        .groupBy("month")
        .agg(avg("cpi").alias("cpi"))
        .where("cpi > 0")
    )
    # Safe to broadcast: the deflator has one row per month regardless of input size.
    monthly = shares.where("months_in_period = 1").join(broadcast(deflator), "month")
    return monthly.selectExpr(
        *PRICE_KEY,
        "cpi",
        "farmgate_equivalent / cpi * 100 AS real_farm",
        "retail_price / cpi * 100 AS real_store",
    )


def pass_through(prices: DataFrame, move_threshold: float) -> DataFrame:
    """Compute farm-to-retail pass-through for large year-over-year rises and falls in real prices.

    The rate for each direction is the sum of retail changes over the sum of farmgate changes, so
    small farmgate changes cannot inflate it.
    """
    lagged = with_month_lag(
        prices,
        SERIES_KEY,
        MONTHS_IN_YEAR,
        farm_before="real_farm",
        store_before="real_store",
    )
    changes = lagged.where("farm_before IS NOT NULL").selectExpr(
        *SERIES_KEY,
        "real_farm - farm_before AS farm_move",
        "real_store - store_before AS store_move",
        f"{relative_change('real_farm', 'farm_before')} AS farm_change",
        f"farm_change > {move_threshold}D AS up",
        f"farm_change < {-move_threshold}D AS down",
    )

    def build_aggs(direction: str) -> list[Column]:
        filter_sql = f"FILTER (WHERE {direction})"
        ratio = f"try_divide(sum(store_move) {filter_sql}, sum(farm_move) {filter_sql})"
        return [
            expr(f"count_if({direction}) AS {direction}_months"),
            expr(f"{ratio} AS {direction}_pass_through"),
        ]

    return changes.groupBy("geo_code", "staple").agg(
        *build_aggs("up"), *build_aggs("down")
    )
