"""Latest retail prices for all commodities, mapped to official locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from pricetrail.settings import RETAIL
from pricetrail.staging.lines import filter_latest_snapshot, priced_rows


def official_places(geolocations: DataFrame) -> DataFrame:
    """Return official locations with ``geo_label``, the join key for retail lines."""
    return geolocations.select(
        lower("geolocation").alias("geo_label"), "geo_code", "geolocation"
    )


def retail_lines_with_places(lines: DataFrame, geolocations: DataFrame) -> DataFrame:
    """Return the latest retail lines with the official ``geo_code`` and ``geolocation``, if any."""
    retail = filter_latest_snapshot(lines, RETAIL).drop("geolocation")
    return retail.join(official_places(geolocations), "geo_label", "left")


def retail_prices(retail_lines: DataFrame, source_tables: DataFrame) -> DataFrame:
    """Expand location-mapped retail lines to one row per price, with the commodity group."""
    groups = source_tables.select("table_id", "commodity_group")
    label_cols = [
        "geo_code",
        "geolocation",
        "geo_level",
        "commodity_group",
        "commodity",
    ]
    prices = priced_rows(
        retail_lines.join(groups, "table_id", "left"), *label_cols, "released_at"
    )
    return prices.select("month", *label_cols, "price", "released_at")
