"""Versioned tables with atomic multi-table commits.

    NAME/VERSION/part-*.parquet    one immutable version of a table
    _editions/00000007.json        manifest of each table's published version

New versions are staged as drafts, invisible to readers, and then committed by writing one small
manifest. An interrupted run leaves published data unchanged, and active readers keep their files.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricetrail.concurrency import run_concurrently
from pricetrail.sources.storage import Location, new_version


class EditionStore:
    """Reads and publishes versioned tables in a folder. Only one run may publish at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)
        self._editions = self._folder / "_editions"

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace the given tables, leaving the others unchanged."""
        version = new_version()
        write_tasks = {
            name: partial(self.draft, name, df, version) for name, df in tables.items()
        }
        run_concurrently(self._spark, write_tasks)
        self.release(tables, version)

    def draft(self, name: str, df: DataFrame, version: str) -> DataFrame:
        """Stage a new version of a table and return a DataFrame that reads the written files."""
        path = f"{self._folder}/{name}/{version}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def release(self, names: Iterable[str], version: str) -> None:
        """Commit the staged version of the given tables by writing a new manifest."""
        edition_number, versions = self._current_edition()
        manifest = json.dumps(versions | dict.fromkeys(names, version), indent=2)
        (self._editions / f"{edition_number + 1:08d}.json").create_text(manifest)

    def versions(self) -> dict[str, str]:
        """Return the currently published version of each table."""
        return self._current_edition()[1]

    def read(self, name: str, versions: Mapping[str, str] | None = None) -> DataFrame:
        """Read a table at its current version, or at the version pinned in ``versions``."""
        versions = versions or self.versions()
        if name not in versions:
            raise FileNotFoundError(f"{name} has not been published in {self._folder}")
        return self._spark.read.parquet(f"{self._folder}/{name}/{versions[name]}")

    def written_millis(self) -> dict[str, int]:
        """Return each published table's write time, omitting tables with no ``_SUCCESS`` marker."""
        markers = {
            name: self._folder / f"{name}/{version}/_SUCCESS"
            for name, version in self.versions().items()
        }
        return {
            name: marker.modified_millis()
            for name, marker in markers.items()
            if marker.exists()
        }

    def _current_edition(self) -> tuple[int, dict[str, str]]:
        manifest_names = [
            name for name in self._editions.names() if name.endswith(".json")
        ]
        if not manifest_names:
            return 0, {}
        latest = manifest_names[-1]
        return int(latest.removesuffix(".json")), json.loads(
            (self._editions / latest).read_text()
        )
