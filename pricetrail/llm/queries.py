"""Queries that run each corpus operator on a full table, given a session and a table folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    array_remove,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from pricetrail.llm.byte_pairs import BytePairCodec
from pricetrail.llm.chat_template import ChatTemplate
from pricetrail.llm.corpus import read_table
from pricetrail.llm.decontamination import find_benchmark_items
from pricetrail.llm.frames import text_or_empty, read_tokenizer_file
from pricetrail.llm.language_model import fit_language_model
from pricetrail.llm.main_text import extract_main_text, starter_extractor
from pricetrail.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from pricetrail.llm.neighbours import NeighbourGraph
from pricetrail.llm.prefix_counts import token_count, with_prefix_counts
from pricetrail.llm.reply_trees import format_best_branches, turns_to_messages
from pricetrail.llm.secret_scan import BASE_RULES, SecretRule, SecretLedger
from pricetrail.llm.toxicity import ToxicityModel, fit_toxicity
from pricetrail.llm.unigrams import unigram_scores
from pricetrail.sources.scratch import create_scratch_folder

BYTE_PAIR_RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. One fifth are ``held_out`` of training for evaluation."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    scored_df = docs.select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        model.score(col("text")).alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model used by :func:`toxicity_scores`, excluding the held-out labels."""
    return fit_toxicity(docs, labels.where(_fold(5) != 0))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    codec = BytePairCodec.from_rank_file(
        read_tokenizer_file(spark, BYTE_PAIR_RANKS_FILE)
    )
    ids = col("token_ids")
    return codec.encode(read_table(spark, folder, "documents")).select(
        "doc_id",
        size(ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2(codec.decode(ids), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    docs = read_table(spark, folder, "documents")
    return near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text and its length."""
    text = extract_main_text(col("html"), starter_extractor()).alias("text")
    pages = read_table(spark, folder, "pages").select("page_id", "url", text)
    return pages.withColumn("n_chars", length("text").cast("bigint"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding among all other embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return NeighbourGraph.build(vectors).search(
        vectors.where("vec_id % 50 = 0"), count=5
    )


def secret_findings(
    spark: SparkSession, folder: str, ledger_folder: str | None = None
) -> DataFrame:
    """Scan each document for secrets, returning base-rule counts and a digest, and all spans.

    Pass a ``ledger_folder`` so that later runs can skip texts that have already been scanned.
    """
    scanner = SecretLedger(
        spark, ledger_folder or create_scratch_folder(spark, "ledger")
    )
    kinds = col("secrets.kind")
    counts = {
        f"n_{rule.kind}": size(kinds) - size(array_remove(kinds, rule.kind))
        for rule in BASE_RULES
    }
    return scanner.scan(read_table(spark, folder, "documents"), ["doc_id"]).select(
        "doc_id",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        sha2(_format_spans(BASE_RULES), 256).alias("base_sha256"),
        _format_spans(scanner.rules).alias("spans"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_table(spark, folder, "documents")
    num_tokens = token_count(col("prefix_tokens")).cast("bigint")
    return with_prefix_counts(
        docs, read_tokenizer_file(spark, SENTENCEPIECE_MODEL_FILE)
    ).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes"),
        num_tokens.alias("n_tokens"),
        (num_tokens > CONTEXT_TOKENS).alias("over_limit"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning sizes and digests of turns and loss-span text."""
    template = ChatTemplate()
    formatted = col("formatted")
    parsed_df = format_best_branches(
        turns_to_messages(turns), template=template
    ).select(
        col("tree_id").alias("conv_id"),
        template.read_turns(formatted).alias("turns"),
        array_join(template.read_spans(formatted, col("loss_spans")), "").alias(
            "trained"
        ),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count and the closest match."""
    docs = read_table(spark, folder, "documents")
    matches = find_benchmark_items(docs, read_table(spark, folder, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.min(struct("distance", "item_id")).alias("closest"),
    )
    return (
        docs.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.item_id",
            "closest.distance",
        )
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability and unigram baseline. A seventh are ``held_out``."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _fold(7) == 2
    train_df = docs.where(~is_held_out)
    scores = fit_language_model(train_df).score(docs)
    joined_df = unigram_scores(train_df, docs).join(scores, "doc_id")
    return joined_df.select(
        "doc_id", is_held_out.alias("held_out"), *joined_df.columns[1:]
    )


def _fold(num_folds: int) -> Column:
    """Assign each document to a fold, deterministically across runs and engines."""
    return crc32(col("doc_id").cast("string")) % num_folds


def _format_spans(rules: tuple[SecretRule, ...]) -> Column:
    """Format the rules' ``secrets`` as "kind:start:end,...", sorted by start, then rule order."""
    kinds = lit([rule.kind for rule in rules])

    def to_sortable_struct(span: Column) -> Column:
        formatted = concat_ws(":", span.kind, span.start, span.end).alias("written")
        return struct(span.start, array_position(kinds, span.kind), formatted)

    spans = F.filter("secrets", lambda span: array_contains(kinds, span.kind))
    return array_join(sort_array(transform(spans, to_sortable_struct))["written"], ",")
