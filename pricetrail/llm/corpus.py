"""Corpus table reader and Spark session defaults for processing long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.session import set_defaults, apply_runtime_defaults

_SPARK_CONF_DEFAULTS = {
    # Spark's default of 10,000 rows would send tens of megabytes of text to Python per batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # The Parquet reader's default batch size of 4,096 rows is similarly too large.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def read_table(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    """Read ``<base_path>/<table_name>.parquet``, applying defaults for any unset session options."""
    set_defaults(apply_runtime_defaults(spark), _SPARK_CONF_DEFAULTS)
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{table_name}.parquet")
