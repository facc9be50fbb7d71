"""Published marts, stored as :class:`EditionStore` tables in a lake's ``mart`` folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from pricetrail.sources.editions import EditionStore

# Ascending sort expressions for each mart. The key comes last to make the order deterministic.
MARTS = {
    "farmer_share_monthly": ("month", "geo_code", "staple"),
    "change_only_monthly": ("staple", "month"),
    "food_verdicts": ("-middle_change", "staple"),
    "price_changes_yearly": ("farm_change - store_change", "staple", "change_only"),
    "growth_since_2018": ("-(store_change - farm_change)", "staple", "change_only"),
    "seasonal_baseline": ("staple", "calendar_month"),
}


def mart_sort_order(name: str) -> list[Column]:
    """Return the sort order used to write a mart, with nulls last."""
    return [expr(sort_expr).asc_nulls_last() for sort_expr in MARTS[name]]


class MartStore(EditionStore):
    """Reads and publishes the marts under a lake's root, sorting each one on write.

    Attributes:
        drafted_rows: The row count of the latest draft this store wrote for each mart.
    """

    def __init__(self, spark: SparkSession, lake: str):
        super().__init__(spark, f"{lake}/mart")
        self.drafted_rows: dict[str, int] = {}

    def draft(self, name: str, df: DataFrame, version: str) -> DataFrame:
        # Count after the sort, which scans its input an extra time to sample range boundaries.
        observation = Observation()
        sorted_df = df.orderBy(*mart_sort_order(name)).observe(
            observation, count("*").alias("rows")
        )
        draft = super().draft(name, sorted_df, version)
        self.drafted_rows[name] = observation.get["rows"]
        return draft
