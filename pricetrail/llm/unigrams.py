"""Unigram baseline for evaluating language models, using exact counts and add-one smoothing."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    log10,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from pricetrail.llm.frames import frequent_words, text_or_empty, word_counts

# Words are never empty, so the empty string is a safe end-of-text token.
_END_TOKEN = ""


def unigram_scores(
    training: DataFrame,
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    broadcast_words: int = 300_000,
) -> DataFrame:
    """Score each text in ``docs`` using the token counts from ``training``.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Null
    texts are treated as empty. Results are deduplicated by key and text. The counts of at most
    ``broadcast_words`` frequent words are broadcast, so only rare words are shuffled.

    Returns:
        ``key``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and ``base_score``:
        the sum of log10((count + 1) / (train_tokens + distinct training tokens + 1)).
    """
    counts = word_counts(
        _explode_tokens(training.select(text_or_empty(text).alias("text")))
    )
    total_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(occurrences), 0)", "count(*)"
    ).first()
    frequent_counts = broadcast(frequent_words(counts, broadcast_words))

    texts = docs.select(col(key).alias("key"), text_or_empty(text).alias("text"))
    tokens = _explode_tokens(texts.withColumn("digest", xxhash64("text")))
    tokens_with_counts = tokens.join(frequent_counts, "word", "left")
    rare_word = when(col("occurrences").isNull(), col("word")).alias("word")
    partial_aggs = tokens_with_counts.groupBy("key", "digest", rare_word).agg(
        count("*").alias("tokens"),
        count_if(col("word") == _END_TOKEN).alias("ends"),
        F.sum(log10(col("occurrences") + 1)).alias("settled"),
    )
    # Each text's frequent words are already aggregated into one row with a null word. Salt that
    # join key with a value that matches nothing to avoid skew.
    salted_word = coalesce("word", concat(lit(" "), F.hash("key", "digest")))
    joined = partial_aggs.withColumn("word", salted_word).join(counts, "word", "left")

    num_copies_sql = "sum(ends)"
    log_counts_sql = "coalesce(settled, tokens * log10(coalesce(occurrences, 0) + 1))"
    scores = joined.groupBy("key", "digest").agg(
        expr(f"sum(tokens) div {num_copies_sql} AS n_tokens"),
        expr(
            f"sum(nvl2(coalesce(settled, occurrences), tokens, 0)) div {num_copies_sql} AS n_known"
        ),
        expr(f"{total_tokens}L AS train_tokens"),
        expr(
            f"sum({log_counts_sql} - tokens * log10({total_tokens + vocab_size + 1})) / {num_copies_sql} AS base_score"
        ),
    )
    return scores.drop("digest").withColumnRenamed("key", key)


def _explode_tokens(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per token, stored in the ``word`` column."""
    words = regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)
    tokens = df.withColumn("word", explode(array_append(words, _END_TOKEN)))
    return tokens.withColumn("word", _lower_ascii(col("word")))


def _lower_ascii(word: Column) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` is much faster than ``translate``, but is only correct here for all-ASCII words.
    """
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(word) == octet_length(word), lower(word)).otherwise(translated)
