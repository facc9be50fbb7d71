"""Lake jobs, each run against a new scratch lake built from a folder of input tables.

For a persistent lake, call the underlying functions directly or use the CLI.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pricetrail.concurrency import run_concurrently
from pricetrail.operators.combine import summary_frame, union_all
from pricetrail.plans import views
from pricetrail.plans.build import DraftBuild, PublishedBuild
from pricetrail.plans.export import describe_export, export_datasets
from pricetrail.settings import NEWEST_RELEASES_FROM, REPORT_DAY, Settings
from pricetrail.sources.lookups import describe_columns, read_lookups, write_lookups
from pricetrail.sources.marts import MartStore
from pricetrail.sources.scratch import releasing_scratch, create_scratch_folder
from pricetrail.sources.tables import Tables
from pricetrail.staging.wide import price_ranges, series_coverage

# Staples ordered by weakest downward price pass-through, with the latest farmer share.
EXAMPLE_STATEMENT = """
    SELECT staple, verdict, up_pass_through, down_pass_through, month, farmer_share
    FROM verdicts JOIN shares USING (staple)
    WHERE geo_level = 'national' AND is_latest
    ORDER BY down_pass_through NULLS LAST, staple
"""


def load_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lookup tables as CSV, load them with their declared schemas, and describe them."""
    csv_folder = create_scratch_folder(spark, "lookups")
    write_lookups(Tables(spark, folder), csv_folder)
    return describe_columns(spark, read_lookups(spark, csv_folder))


def _published_share_stats(store: MartStore) -> tuple[int | None, date | None]:
    """Return the row count and latest month of the published share mart."""
    if "farmer_share_monthly" not in store.versions():
        return None, None
    return tuple(
        store.read("farmer_share_monthly").agg(count("*"), F.max("month")).first()
    )
