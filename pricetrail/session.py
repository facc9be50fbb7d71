"""Create and configure Spark sessions for this library's jobs."""

from __future__ import annotations

import re
import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def get_session(
    app_name: str = "pricetrail", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and checkpoint directory come from spark-submit."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every column expression doubles planning time.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A build and its checks compile several hundred classes; the default cache holds 100.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Let Spark clean up checkpoints that a long-running session no longer references.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (config or {})
    )
    return apply_runtime_defaults(builder.getOrCreate())


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime options that the jobs are tuned for, unless the user has set them."""
    cores = spark.sparkContext.defaultParallelism
    options = {
        # The default 200 is too high locally, especially for streaming, and too low for a cluster.
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(200, 4 * cores)
        ),
        # One table or staple can account for a third of a join's rows. Splitting the skewed
        # partition is worthwhile even if it adds a shuffle after the join.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # The raw zone has one directory per table; by default Spark runs a listing task for each.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # Parsing lines costs far more than reading, so use small partitions but cap their count.
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.files.maxPartitionBytes": "32m",
        "spark.sql.files.maxPartitionNum": "500000",
        # Keep shuffle partitions small too: each compact series explodes into a hundred rows.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # A row sent to Python can hold a file block, so limit Arrow batches by bytes, not rows.
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
        # Streaming state retains every line and release seen, which outgrows the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    set_defaults(spark, options)
    return spark


def set_defaults(spark: SparkSession, options: Mapping[str, str]) -> None:
    """Set each runtime option that is not already configured."""
    for key, value in options.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need this library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
