"""Streaming jobs over a folder of input tables.

Each job processes the data added since its last run on the same ``store``, in micro-batches of
about ``batch_bytes``, and returns the persisted result. Without a ``store``, it starts from the
beginning in a scratch folder. Downloads and lookups are static during a run. The landing job
retains lines that arrive before their download for a later run; the price and count jobs require
the download to be recorded first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.releases.listings import filter_tracked_releases
from pricetrail.sources.scratch import create_scratch_folder
from pricetrail.sources.tables import BATCH_BYTES, Tables
from pricetrail.staging.feed import Feed


def _load_streaming_feed(spark: SparkSession, folder: str, batch_bytes: int) -> Feed:
    tables = Tables(spark, folder)
    lines = tables.stream("snapshot_lines", batch_bytes)
    return Feed.of_downloads(tables.replace(snapshot_lines=lines))
