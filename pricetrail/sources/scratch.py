"""Intermediate results, kept in the shared folder that the cluster names in spark.checkpoint.dir.

Nothing here lives on an executor, so losing one never loses a stored result.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from pricetrail.session import is_local, set_defaults
from pricetrail.sources.storage import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A task writes up to this many output partitions concurrently before falling back to a sort.
_CONCURRENT_WRITER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_checkpoint_folder_lock = threading.Lock()
_scoped_locations: ContextVar[list[Location] | None] = ContextVar(
    "short_lived", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    with _checkpoint_folder_lock:
        if context.getCheckpointDir() is None:
            if configured_dir is None and not is_local(spark):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="pricetrail-")
            )
    return configured_dir or context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    return str(
        Location(spark, get_checkpoint_folder(spark)).new_temporary_folder(prefix)
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage and keeping partitions and order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: str
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Return the :func:`checkpointed` DataFrame and SQL aggregates observed in the same pass."""
    observation = Observation()
    metrics = {
        f"measure_{i}": expr(aggregate) for i, aggregate in enumerate(aggregates)
    }
    result = checkpointed(
        df.observe(observation, *(x.alias(name) for name, x in metrics.items()))
    )
    values = observation.get
    return result, *(values[name] for name in metrics)


def stored(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet. Suits large results that are only partially read.

    ``partition_by`` takes low-cardinality columns, which move to the end of the schema. Filters on
    them benefit from partition pruning.
    """
    spark = df.sparkSession
    folder = Location(spark, create_scratch_folder(spark, "model"))
    if (scoped_folders := _scoped_locations.get()) is not None:
        scoped_folders.append(folder)
    path = f"{folder}/rows"
    # Price strings rarely repeat, so they only compress well with a codec that uses entropy coding.
    writer = df.write.option("compression", "zstd")
    if partition_by:
        set_defaults(spark, _CONCURRENT_WRITER_OPTIONS)
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block.

    Multi-step jobs persist each step's result, so keeping shuffle files only wastes disk space.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`releasing_shuffles` and delete the block's :func:`stored` results on exit.

    Only folders that :func:`stored` created within this block are removed.
    """
    scoped_folders: list[Location] = []
    token = _scoped_locations.set(scoped_folders)
    try:
        with releasing_shuffles(spark):
            yield
    finally:
        _scoped_locations.reset(token)
        for folder in scoped_folders:
            folder.remove()
