"""Helpers for data quality checks made up of several named rules.

A rule is a DataFrame with one row per tested ``subject`` and a ``broken`` flag marking violations.
The same rules can be aggregated into a summary or filtered to the violating rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit

from pricetrail.operators.combine import summary_frame, union_all
from pricetrail.operators.coverage import with_match_flag

Rules = Mapping[str, DataFrame]


def expect_condition(
    df: DataFrame, subject_columns: Sequence[str], condition: Column
) -> DataFrame:
    """Expect every row to satisfy ``condition``. A null result counts as a violation."""
    subject_json = expr(f"to_json(struct({', '.join(subject_columns)})) AS subject")
    return df.select(subject_json, (~condition.eqNullSafe(True)).alias("broken"))


def not_null(df: DataFrame, subject_columns: Sequence[str], column: str) -> DataFrame:
    """Expect ``column`` to contain no nulls."""
    return expect_condition(df, subject_columns, isnotnull(column))


def expect_accepted_values(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Expect every non-null value of ``column`` to be in ``values``."""
    return expect_condition(
        _drop_nulls(df, column), df.columns, col(column).isin(*values)
    )


def expect_unique(df: DataFrame, column: str) -> DataFrame:
    """Expect the non-null values of ``column`` to be unique."""
    duplicates = df.groupBy(column).count().where("count > 1")
    flagged = with_match_flag(_drop_nulls(df, column), duplicates, [column], "repeated")
    return expect_condition(flagged, df.columns, ~col("repeated"))


def found_in(df: DataFrame, parent: DataFrame, *join_keys: str) -> DataFrame:
    """Expect every row to have a match in ``parent``, unless its first join key is null."""
    flagged = with_match_flag(_drop_nulls(df, join_keys[0]), parent, join_keys, "found")
    return expect_condition(flagged, df.columns, col("found"))


def count_violations(
    rules: Rules, already_passed: Mapping[str, int] | None = None
) -> DataFrame:
    """Return ``rows_checked`` and ``violations`` per ``rule``, including rules with no rows.

    ``already_passed`` maps rule names to counts of additional rows that are known to pass.
    """
    results = _union_rules(rules).selectExpr("rule", "1L AS subjects", "broken")
    passed_counts = summary_frame(
        results.sparkSession,
        [(name, (already_passed or {}).get(name, 0), False) for name in rules],
        "rule string, subjects bigint, broken boolean",
    )
    return (
        results.union(passed_counts)
        .groupBy("rule")
        .agg(
            F.sum("subjects").alias("rows_checked"),
            count_if("broken").alias("violations"),
        )
    )


def find_violations(rules: Rules) -> DataFrame:
    """Return the ``rule`` and ``subject`` of each violation."""
    return _union_rules(rules).where("broken").select("rule", "subject")


def _union_rules(rules: Rules) -> DataFrame:
    return union_all(df.withColumn("rule", lit(name)) for name, df in rules.items())


def _drop_nulls(df: DataFrame, column: str) -> DataFrame:
    return df.where(isnotnull(column))
