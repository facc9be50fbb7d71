"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricetrail.session import apply_runtime_defaults

# Listings and responses fetched from the statistics office, plus user baskets.
COLLECTED_SCHEMAS = {
    "listings": """
        entry_id string, entry_type string, updated string, folder string,
        listed_at timestamp_ntz""",
    "downloads": """
        download_id bigint, table_id string, released_at timestamp_ntz, fetched_at timestamp_ntz,
        header_line string""",
    "snapshot_lines": """
        table_id string, released_at timestamp_ntz, line_no bigint, line_text string""",
    "basket_lines": """
        basket_id bigint, line_no int, staple string, item string, quantity double,
        is_example boolean""",
}

# Lookup tables maintained manually by analysts.
LOOKUP_SCHEMAS = {
    "source_tables": "table_id string, kind string, commodity_group string, header_start string",
    "geolocations": "geo_code string, geolocation string, geo_level string, region_code string",
    "geo_labels": "geo_label string, geo_code string",
    "staples": "staple string, category string, unit string, commodity string",
    "commodity_maps": """
        staple string, kind string, table_id string, commodity string, retail_yield double,
        farm_measure string, farm_name string, store_name string""",
    "share_exclusions": "geo_code string, staple string, price_month date, reason string",
    "spot_checks": """
        check_id bigint, kind string, table_id string, geo_code string, commodity string,
        price_month date, price double""",
    "public_claims": """
        claim_id bigint, staple string, claim_role string, suspect string, claim string,
        stage string, status string, source_name string, source_url string, source_date date,
        checked date, fine double""",
}

SCHEMAS = COLLECTED_SCHEMAS | LOOKUP_SCHEMAS

BATCH_BYTES = 256 * 2**30


class Tables:
    """Reader for a folder of input tables, each stored as a ``NAME.parquet`` file or folder.

    ``tables["staples"]`` loads a table lazily: no files are listed or read before first access.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = apply_runtime_defaults(spark)
        self.folder = str(folder).rstrip("/")
        self._frames = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read.schema(SCHEMAS[name])
            self._frames[name] = reader.parquet(f"{self.folder}/{name}.parquet")
        return self._frames[name]

    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read a table as a file stream, splitting any backlog into micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # The file source only accepts a single file if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(self.spark, self.folder, self._frames | overrides)

    def fetched_before(self, day: date) -> Tables:
        """Return a point-in-time view as of the start of ``day``, excluding later downloads."""
        return self.replace(downloads=self["downloads"].where(is_fetched_before(day)))


def is_fetched_before(day: date) -> Column:
    """Return a predicate for downloads or snapshots fetched before the start of ``day``."""
    return col("fetched_at") < lit(day.isoformat()).cast("timestamp_ntz")
