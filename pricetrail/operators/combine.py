"""Helpers for combining and creating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import ArrayType, DataType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into exactly one row."""
    unioned = union_all(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_array = lit(None).cast(ArrayType(DataType.fromDDL(schema)))
    return spark.range(0).select(inline(null_array)).limit(0)


def summary_frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small job summary DataFrame via Arrow, so executors need no Python workers."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records), struct_type)
