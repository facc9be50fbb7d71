"""Read and write manually maintained lookup tables as CSV for analysts to edit and review."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from pricetrail.concurrency import run_concurrently
from pricetrail.operators.combine import summary_frame, union_all
from pricetrail.sources.tables import LOOKUP_SCHEMAS, Tables

# Escape quotes by doubling them, as spreadsheets do, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_lookup(rows: DataFrame, folder: str, name: str) -> None:
    """Write a lookup table to the new folder ``folder/NAME.csv``."""
    rows.write.options(**_CSV_OPTIONS, quoteAll=True).csv(f"{folder}/{name}.csv")


def write_lookups(tables: Tables, folder: str) -> None:
    """Write all lookup tables concurrently."""
    write_tasks = {
        name: partial(write_lookup, tables[name], folder, name)
        for name in LOOKUP_SCHEMAS
    }
    run_concurrently(tables.spark, write_tasks)


def read_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or folder ``folder/NAME.csv`` with its declared schema. Empty strings are null.

    A header or type mismatch fails the job that reads the data.
    """
    strict_options = {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False}
    reader = spark.read.schema(LOOKUP_SCHEMAS[name]).options(
        **_CSV_OPTIONS, **strict_options
    )
    return reader.csv(f"{folder}/{name}.csv")


def read_lookups(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all lookup tables, keyed by name for use with ``Tables.replace``."""
    return {name: read_lookup(spark, folder, name) for name in LOOKUP_SCHEMAS}


def describe_columns(
    spark: SparkSession, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Profile each lookup column: row, null and distinct counts, plus total length for strings."""
    key_cols = ["lookup", "column_name"]
    values = union_all(_unpivot_lookup(name, rows) for name, rows in lookups.items())
    counts = (
        values.groupBy(*key_cols, "value")
        .count()
        .groupBy(*key_cols)
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            count("value").alias("distinct_count"),
            expr("sum(char_length(value) * count) AS char_count"),
        )
    )
    column_types = summary_frame(
        spark,
        [(name, *column) for name, rows in lookups.items() for column in rows.dtypes],
        "lookup string, column_name string, type string",
    )
    return column_types.join(counts, key_cols, "left").selectExpr(
        *key_cols,
        "coalesce(row_count, 0) AS row_count",
        "coalesce(null_count, 0) AS null_count",
        "coalesce(distinct_count, 0) AS distinct_count",
        "if(type = 'string', coalesce(char_count, 0), NULL) AS char_count",
    )


def _unpivot_lookup(name: str, rows: DataFrame) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    stringified = rows.selectExpr(
        *(
            f"string({col}{' + 0' if dtype == 'double' else ''}) AS {col}"
            for col, dtype in rows.dtypes
        )
    )
    return stringified.unpivot([], rows.columns, "column_name", "value").withColumn(
        "lookup", lit(name)
    )
