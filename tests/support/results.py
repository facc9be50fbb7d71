"""Helpers for collecting and comparing query results."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from pricetrail import definitions
from pricetrail.operators.combine import summary_frame
from pricetrail.registry import QUERIES
from pricetrail.sources.tables import SCHEMAS


class ReferenceResults:
    """Results of the reference SQL over a folder of input tables, computed once and cached."""

    def __init__(self, folder: str):
        self.database = duckdb.connect()
        self._made: set[str] = set()
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            self.database.execute(
                f"CREATE TABLE {name} AS FROM read_parquet('{files}')"
            )

    def __getitem__(self, name: str) -> pa.Table:
        for step in (*definitions.resolve_dependencies(name), name):
            if step not in self._made:
                self.database.execute(
                    f"CREATE TABLE {step} AS {definitions.statement(step)}"
                )
                self._made.add(step)
        return self.database.table(name).to_arrow_table()


@contextmanager
def running(
    spark: SparkSession,
    folder: str,
    names: Iterable[str],
    options: dict[str, str] | None = None,
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Run the named queries concurrently, each in its own session, and yield their futures."""

    def run_query(name: str) -> pa.Table:
        session = spark.newSession()
        for key, value in (options or {}).items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, folder)
        assert_scalable(get_physical_plan(result_df))
        return result_df.toArrow()

    pool = ThreadPoolExecutor(8)
    try:
        yield {name: pool.submit(run_query, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def watching_plans(look_at: Callable[[str], None]) -> Iterator[None]:
    """Call ``look_at`` with the physical plan of every checkpointed or written DataFrame.

    Checkpoints and writes truncate lineage, so these plans are not visible downstream.
    """
    original_checkpoint = ClassicDataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def patched_checkpoint(df: DataFrame) -> DataFrame:
        look_at(get_physical_plan(df))
        return original_checkpoint(df)

    def patched_parquet(writer: DataFrameWriter, *args: str) -> None:
        look_at(get_physical_plan(writer._df))
        original_parquet(writer, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "checkpoint", patched_checkpoint)
        patch.setattr(DataFrameWriter, "parquet", patched_parquet)
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as ``explain`` would print it."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(plan: str) -> None:
    """Assert there are no Cartesian or nested loop joins, row-wise UDFs or quadratic filters.

    Predicate pushdown can inline an array's entire expression into a lambda.
    """
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    for condition in re.findall(r"\bFilter (.*)", plan):
        paren_stack = []
        for token in re.findall(r"lambdafunction\(|[()]", condition):
            paren_stack = paren_stack[:-1] if token == ")" else [*paren_stack, token]
            assert paren_stack.count("lambdafunction(") <= 1, condition


def table(spark: SparkSession, schema: str, *values: tuple) -> DataFrame:
    """Create a small DataFrame from the given rows."""
    return summary_frame(spark, values, schema)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.schema.names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        if name in float_cols:
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        else:
            assert left.equals(right), (
                name,
                left.combine_chunks().diff(right.combine_chunks()),
            )
