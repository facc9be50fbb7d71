"""Row numbers and exact medians over groups of any size.

A ``row_number`` window sorts each group in one task, and ``median`` holds a group's values in one
task's memory. These operators range-partition by the sort order instead, so a skewed group that
holds most or all of the rows is still distributed across the cluster.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from pricetrail.sources.scratch import checkpointed

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number by ``order`` in each ``within`` group.

    ``order`` should leave no ties, and the ``within`` columns must not be null.
    """
    numbered = _with_global_row_number(df, [*within, *order])
    if not within:
        return numbered
    group_starts = numbered.groupBy(*within).agg(F.min("position").alias("_start"))
    position = col("position") - col("_start") + 1
    return numbered.join(group_starts, list(within)).select(
        *df.columns, position.alias("position")
    )


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the median of each column's non-null values, or null if it has none."""
    values = df.unpivot([], list(columns), "measure", "value").where(
        "value IS NOT NULL"
    )
    numbered = _with_global_row_number(values, ["measure", "value"])
    midpoints = numbered.groupBy("measure").agg(
        ((F.min("position") + F.max("position")) / 2).alias("centre")
    )
    middle = numbered.join(broadcast(midpoints), "measure").where(
        "abs(position - centre) < 1"
    )
    return middle.agg(
        *(
            avg(when(col("measure") == name, col("value"))).alias(name)
            for name in columns
        )
    )


def _with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, then offset row numbers by the sizes of preceding partitions."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = checkpointed(sorted_df.withColumn("_id", monotonically_increasing_id()))
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    row_index = col("_id").bitwiseAND(2**_ROW_BITS - 1)

    # Only one count per partition is collected to the driver.
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    partition_offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    return sorted_df.select(
        *df.columns, (partition_offset + row_index).alias("position")
    )
