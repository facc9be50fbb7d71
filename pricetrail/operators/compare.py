"""Reconciliation of two versions of a table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricetrail.operators.lookup import Lookup
from pricetrail.sources.scratch import checkpoint_with_metrics

TOLERANCE = 1e-9

# Checksums quantize doubles on two offset grids. Near-equal values may straddle a rounding boundary
# on one grid, but never on both. The offsets are irrational because round numbers and simple
# fractions are common in the data.
_GRID_OFFSETS = (math.pi % 1, math.pi % 1 + 0.5)


@dataclass(frozen=True)
class Comparison:
    """A comparison of two versions of a table on the columns of ``expected``.

    Attributes:
        actual: The version under test.
        expected: The reference version.
        key: The primary key columns, which must not be null.
        settled_rows: The number of additional rows already known to match.
    """

    actual: DataFrame
    expected: DataFrame
    key: Sequence[str]
    settled_rows: int = 0

    def of(self, *columns: str) -> Comparison:
        """Return a comparison restricted to the given columns."""
        expected = self.expected.select(*self.key, *columns)
        return Comparison(self.actual, expected, self.key, self.settled_rows)

    def narrowed(self, block_key: Sequence[str]) -> Comparison:
        """Return a comparison that excludes blocks of rows with matching checksums.

        ``block_key`` is a subset of the key columns. Only per-block checksums are shuffled, which
        avoids a full row-level join of two large tables that mostly match.
        """
        block_key = list(block_key)
        first, second = (self._checksum(block_key, offset) for offset in _GRID_OFFSETS)
        digest = f"struct(count(*) AS rows, {first} AS first, {second} AS second)"
        actual = self.actual.groupBy(block_key).agg(expr(f"{digest} AS actual"))
        expected = self.expected.groupBy(block_key).agg(expr(f"{digest} AS expected"))
        match_expr = """(
            actual.rows = expected.rows
            AND (actual.first = expected.first OR actual.second = expected.second)
        ) IS TRUE AS agrees"""
        blocks, num_matched_rows, num_mismatched_blocks = checkpoint_with_metrics(
            actual.join(expected, block_key, "full").selectExpr("*", match_expr),
            "coalesce(sum(if(agrees, actual.rows, 0)), 0)",
            "count_if(NOT agrees)",
        )
        mismatched = blocks.where("NOT agrees").select(block_key)
        mismatched = (
            Lookup.of(mismatched).for_join()
            if num_mismatched_blocks
            else mismatched.limit(0)
        )
        return Comparison(
            self.actual.join(mismatched, block_key, "semi"),
            self.expected.join(mismatched, block_key, "semi"),
            self.key,
            self.settled_rows + num_matched_rows,
        )

    def side_by_side(self) -> DataFrame:
        """Full outer join on the key, giving ``actual`` and ``expected`` structs and ``differs``.

        A row differs if it is missing from one side, a value is null on only one side, non-double
        values are unequal, or doubles differ by more than the tolerance (relative for magnitudes
        above 1).
        """
        columns = self._compared_columns()
        values = f"struct({', '.join(name for name, _ in columns)})"
        conditions = [
            "actual IS NULL",
            "expected IS NULL",
            *(_mismatch_sql(*col) for col in columns),
        ]
        actual = self.actual.selectExpr(*self.key, f"{values} AS actual")
        expected = self.expected.selectExpr(*self.key, f"{values} AS expected")
        joined = actual.join(expected, list(self.key), "full")
        return joined.selectExpr("*", f"{' OR '.join(conditions)} AS differs")

    def _checksum(self, block_key: Sequence[str], offset: float) -> str:
        """Return SQL for a block's aggregate checksum, with doubles quantized to the tolerance."""
        hash_inputs = [name for name in self.key if name not in block_key]
        for name, dtype in self._compared_columns():
            value = (
                f"rint({name} / {TOLERANCE} + {offset}D)" if dtype == "double" else name
            )
            hash_inputs += [value, f"isnull({name})"]
        return f"bit_xor(xxhash64({', '.join(hash_inputs)}))"

    def _compared_columns(self) -> list[tuple[str, str]]:
        return [
            (name, dtype)
            for name, dtype in self.expected.dtypes
            if name not in self.key
        ]


def _mismatch_sql(name: str, dtype: str) -> str:
    left, right = f"actual.{name}", f"expected.{name}"
    if dtype != "double":
        return f"NOT {left} <=> {right}"
    scaled_diff = f"abs({left} - {right}) / greatest(1, abs({left}), abs({right}))"
    return f"NOT ({left} <=> {right} OR ({scaled_diff} <= {TOLERANCE}) IS TRUE)"
