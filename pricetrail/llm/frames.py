"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    octet_length,
)

from pricetrail.sources.scratch import checkpointed, checkpoint_with_metrics, stored
from pricetrail.sources.storage import Location

MAX_FREQUENT_WORD_BYTES = 32

_SHORT_ROWS_PER_TASK = 500_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(col_name).cast("string"), lit(""))


def materialize_compacted(
    df: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Run :func:`scratch.checkpoint_with_metrics` on narrow rows, then coalesce by row count.

    The id tables in iterative jobs are far smaller than the corpus that shuffles are sized for.
    """
    checkpointed_df, row_count, *metrics = checkpoint_with_metrics(
        df, "count(*)", *agg_exprs
    )
    return coalesce_for_row_count(checkpointed_df, row_count), *metrics


def coalesce_for_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce the final stage to the number of partitions needed for ``row_count`` narrow rows.

    Do not use on a shuffle join: a task that processes many of its partitions can run out of memory.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, row_count // _SHORT_ROWS_PER_TASK, 2))


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Materialize an aggregate so it can be joined back to rows with a skewed join key.

    Otherwise Spark would reuse the aggregate's shuffle for the join and could not split the skewed
    key. A checkpoint also prevents that reuse, but retains Spark's size estimate. Every join
    multiplies these estimates, so in a loop they grow to millions of digits.
    """
    return stored(aggregated_df)


def word_counts(words_df: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` and checkpoint the result."""
    return checkpointed(words_df.groupBy("word").agg(count("*").alias("occurrences")))


def frequent_words(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short words in :func:`word_counts`, bounding size.

    The frequency cutoff comes from a histogram of a few hundred logarithmic bins, avoiding a sort.
    """
    short_words_df = counts_df.where(octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    frequency_bin = floor(log2("occurrences") * 8)
    remaining = limit
    for bin_index, num_words in sorted(
        short_words_df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        remaining -= num_words
        if remaining < 0:
            return short_words_df.where(frequency_bin > bin_index)
    return short_words_df


def read_tokenizer_file(
    spark: SparkSession, filename: str, base_path: str | None = None
) -> bytes:
    """Read a vocabulary file from ``base_path``, which defaults to the local ``$TOKENIZER_DIR``."""
    base_path = base_path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return (Location(spark, base_path) / filename).read_bytes()
