"""Skew-tolerant reduce-by-key for values that Spark's built-in aggregates cannot combine."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, xxhash64

from pricetrail.operators.combine import union_all
from pricetrail.operators.lookup import Lookup
from pricetrail.sources.scratch import checkpoint_with_metrics

# Tuned for values of about 1 KB: the maximum rows collected per group, the target rows per salt
# bucket of a hot key, and the minimum and maximum rows per task.
MAX_GROUP_ROWS = 4000
SALTED_GROUP_ROWS = 250
_MIN_TASK_ROWS = 200
_MAX_TASK_ROWS = 100_000


def reduce_by_key(
    df: DataFrame,
    value_col: str,
    merge: Callable[[str, str], str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Merge each key's values pairwise, returning one row per key.

    Hot keys with too many rows to collect are first salted and partially aggregated, in as many
    passes as needed. Values for all other keys are shuffled once.

    Args:
        df: Input with ``value_col`` and ``item_id``; all other columns form the key. Identical
            rows are deduplicated. The input is evaluated once, during this call.
        value_col: The name of the column to merge.
        merge: Returns SQL that combines two values. Must be commutative and associative.
        partition_by: The subset of key columns to partition the result by.
    """
    key_cols = [name for name in df.columns if name not in (value_col, "item_id")]
    rest = "slice(gathered, 2, size(gathered))"
    first = f"gathered[0].{value_col}"
    reduce_expr = f"aggregate({rest}, {first}, (so_far, item) -> {merge('so_far', f'item.{value_col}')})"

    def reduce_groups(groups: GroupedData) -> DataFrame:
        collected = groups.agg(
            expr(f"collect_set(struct(item_id, {value_col})) AS gathered")
        )
        return collected.selectExpr(
            "* EXCEPT (gathered)", f"{reduce_expr} AS {value_col}"
        )

    df, row_count = checkpoint_with_metrics(df, "count(*)")
    key_counts = df.groupBy(xxhash64(*key_cols).alias("key_hash")).count()
    max_count = (
        row_count
        if row_count <= MAX_GROUP_ROWS
        else key_counts.agg(F.max("count")).first()[0]
    )
    if max_count > MAX_GROUP_ROWS:
        hot_keys = Lookup.of(key_counts.where(col("count") > MAX_GROUP_ROWS)).for_join()
        is_hot = xxhash64(*key_cols) == col("key_hash")
        hot_df, cold_df = (df.join(hot_keys, is_hot, how) for how in ("semi", "anti"))
        while max_count > MAX_GROUP_ROWS:
            max_count = math.ceil(max_count / SALTED_GROUP_ROWS)
            hot_df = reduce_groups(
                hot_df.groupBy(
                    *key_cols, expr(f"pmod(xxhash64(item_id), {max_count}) AS item_id")
                )
            )
        # The salt and the original ID have different types, so they need separate struct fields.
        unioned = union_all([cold_df, hot_df.withColumnRenamed("item_id", "salt")])
        df = unioned.select(
            *key_cols, value_col, struct("item_id", "salt").alias("item_id")
        )
    return reduce_groups(
        df.repartition(_num_partitions(df, row_count), *partition_by).groupBy(*key_cols)
    )


def _num_partitions(df: DataFrame, row_count: int) -> int:
    # Spark sizes partitions by shuffle bytes, which underestimates the work when rows are exploded.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(
        min(parallelism, row_count // _MIN_TASK_ROWS), row_count // _MAX_TASK_ROWS, 2
    )
