"""Synthetic text generators, DataFrame builders and edge cases shared by the operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricetrail.operators.combine import empty_frame
from tests.support.results import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two  WORDS",
    "Straße ÀÉÎ\u00a0naïve\u2003wide\x85end \x1c\x00",
    "日本語のテキスト 🙂🙂 𠮷 ▁mark",
    "it's <s> </s> <|endoftext|> <0x41> 12345 we'll\n\n\n   indented    ",
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "id key word size count digest blob node rank score vector shard label row kept".split()


def prose(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate random pseudo-words, deterministically for a given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "aeiotnsrlm")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns(
        {x: lit("extra") for x in _CONFLICTING_COLUMNS if x not in df.columns}
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        make_frame(spark, "doc_id bigint, text string", rows)
    )


def make_frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the given schema from a possibly empty iterable of rows."""
    rows = list(rows)
    return table(spark, schema, *rows) if rows else empty_frame(spark, schema)
