"""Derived lookup tables, broadcast only after their actual size has been measured."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pricetrail.sources.scratch import checkpoint_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_FIXED_WIDTH = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}
_SLOT_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and the statistics collected while checkpointing it.

    Spark cannot estimate the size of a join's result, so it would start to shuffle the large side
    of the next join before it learns that this side is small. Measuring first avoids that.

    Attributes:
        rows: The materialized DataFrame.
        byte_count: Its estimated uncompressed size in bytes.
        time_span: An SQL predicate that all rows satisfy. Applied to the large side of a join, it
            is pushed down to the scan, so that older data is neither parsed nor shuffled.
    """

    rows: DataFrame
    byte_count: int
    time_span: str = "true"

    @classmethod
    def of(cls, df: DataFrame, timed_by: str | None = None) -> Lookup:
        """Materialize ``df``. ``timed_by`` names the timestamp column for :attr:`time_span`."""
        row_bytes = " + ".join(
            _estimated_bytes_sql(f"`{name}`", dtype) for name, dtype in df.dtypes
        )
        size_expr = f"coalesce(sum({row_bytes}), 0)"
        if timed_by is None:
            return cls(*checkpoint_with_metrics(df, size_expr))
        bound_exprs = (f"string({agg}({timed_by}))" for agg in ("min", "max"))
        rows, byte_count, start, end = checkpoint_with_metrics(
            df, size_expr, *bound_exprs
        )
        span = f"{timed_by} >= TIMESTAMP_NTZ '{start}' AND {timed_by} <= TIMESTAMP_NTZ '{end}'"
        return cls(rows, byte_count, span if start else "false")

    @property
    def is_empty(self) -> bool:
        return self.byte_count == 0

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is within the size limit and the session allows broadcast joins."""
        threshold = self.rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        return self.byte_count <= BROADCAST_LIMIT_BYTES and not threshold.startswith(
            "-"
        )

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if :attr:`is_broadcast`.

        Larger lookups use a sort-merge join, where adaptive execution splits skewed partitions.
        """
        return broadcast(self.rows) if self.is_broadcast else self.rows.hint("merge")


def _estimated_bytes_sql(column: str, kind: str) -> str:
    """Return SQL that estimates the size in bytes of a value in Spark's row format."""
    slots = (
        f"coalesce(array_size({column}) + 2, 1)" if kind.startswith("array<") else "1"
    )
    if kind.removeprefix("array<").removesuffix(">") in _FIXED_WIDTH:
        return f"{_SLOT_BYTES} * {slots}"
    return f"{_SLOT_BYTES} * {slots} + coalesce(octet_length(string({column})), 0)"
