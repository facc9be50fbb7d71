"""Test that BPE encoding and token counts exactly match tiktoken and SentencePiece."""

from __future__ import annotations

import base64
import hashlib
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit, regexp_extract_all, transform

from pricetrail.llm import queries
from pricetrail.llm.byte_pairs import WORD_PATTERN, BytePairCodec
from pricetrail.llm.prefix_counts import (
    PrefixCounter,
    token_count,
    truncate_to_token_budget,
    with_prefix_counts,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose
from tests.support.results import get_physical_plan, rows

LONG_WORDS = ["a" * 50_001, " " * 3000, "ab" * 999, prose(400, 2).replace(" ", "")]
TEXTS = [*EDGE_CASE_TEXTS, *LONG_WORDS, prose(20_000, 1), "one"]


@pytest.fixture(scope="module")
def codec(tokenizers):
    return BytePairCodec.from_rank_file(
        (tokenizers / queries.BYTE_PAIR_RANKS_FILE).read_bytes()
    )


@pytest.fixture(scope="module")
def byte_library(tokenizers):
    lines = map(
        bytes.split,
        (tokenizers / queries.BYTE_PAIR_RANKS_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = WORD_PATTERN.removeprefix("(?U)")
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def piece_model(tokenizers):
    return (tokenizers / queries.SENTENCEPIECE_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def piece_library(piece_model):
    return sentencepiece.SentencePieceProcessor(model_proto=piece_model)


@pytest.fixture(scope="module")
def counter(piece_model):
    return PrefixCounter(piece_model)


@pytest.fixture(scope="module")
def sample(corpus):
    docs = pq.read_table(corpus / "documents.parquet").sort_by("doc_id")
    return list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))


def test_encodes_and_decodes_edge_case_and_long_texts(spark, codec, byte_library):
    docs = make_documents(spark, enumerate(TEXTS)).withColumn("token_ids", lit("old"))
    encoded = codec.encode(docs, cached_words=2000)
    result = rows(encoded.select("doc_id", "token_ids", codec.decode(col("token_ids"))))
    assert encoded.columns == docs.columns
    assert [ids for _, ids, _ in result] == [
        byte_library.encode_ordinary(x or "") for x in TEXTS
    ]
    assert [decoded for *_, decoded in result] == [(x or "").encode() for x in TEXTS]


def test_decode_skips_unknown_ids_and_preserves_partial_utf8(
    spark, codec, byte_library
):
    lead_byte_id = byte_library.encode_single_token(b"\xf0")
    ids = spark.sql(
        f"SELECT explode(array(array({lead_byte_id}, NULL, -1, 999999), NULL)) AS ids"
    )
    assert rows(ids.select(codec.decode(col("ids")).alias("bytes"))) == [
        (None,),
        (b"\xf0",),
    ]


def test_empty_input_returns_no_rows(spark, codec, piece_model):
    assert codec.encode(make_documents(spark, [])).collect() == []
    assert with_prefix_counts(make_documents(spark, []), piece_model).collect() == []


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_encodes_sample_corpus_using_subquery_lookup(
    spark, corpus, sample, byte_library
):
    def build_expected_row(doc_id, text):
        ids = byte_library.encode_ordinary(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    result = queries.byte_pair_round_trip(spark, str(corpus))
    assert rows(result) == [build_expected_row(*doc) for doc in sample]
    # Projecting the frequent-word lookup table as a separate column would copy it into every row.
    assert "aggregate([], Subquery" in get_physical_plan(result)


@pytest.mark.parametrize("packed", [False, True])
def test_lookup_tables_are_not_inlined_in_physical_plan(spark, codec, packed):
    plan = get_physical_plan(
        codec.encode(make_documents(spark, [(1, prose(50, 1))]), packed=packed)
    )
    assert len(plan) < 100_000
    assert plan.count("aggregate([], Subquery") == 2


@pytest.mark.parametrize("cached_words", [1, 2000])
def test_packed_lookup_matches_only_whole_words(
    spark, codec, byte_library, cached_words
):
    ids_csv = ",".join(map(str, byte_library.encode_ordinary("1234567")))
    texts = [
        *["1234567"] * 20,
        "123",
        "567",
        "345",
        ids_csv,
        "ÿ",
        "þ",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents(spark, enumerate(texts))
    encoded = codec.encode(docs, cached_words=cached_words, packed=True)
    expected = [
        (doc_id, byte_library.encode_ordinary(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert rows(encoded, "doc_id", "token_ids") == expected


def test_rank_map_buckets_are_not_skewed(spark, codec):
    bucket_sizes = transform("buckets", lambda bucket: F.size(bucket))
    ranks = spark.range(1).select(codec._fold.rank_map(spark).alias("buckets"))
    assert ranks.select(array_max(bucket_sizes)).first()[0] <= 16


@pytest.mark.parametrize("packed", [False, True])
def test_bpe_merge_avoids_array_slicing(spark, codec, packed):
    plan = get_physical_plan(
        codec.encode(make_documents(spark, [(1, "one")]), packed=packed)
    )
    assert "array_min(" in plan
    assert "slice(" not in plan


def test_uncached_words_merge_at_boundaries_and_leftmost_first(
    spark, codec, byte_library
):
    short_words = [
        "".join(x) for size in range(1, 7) for x in product("anté", repeat=size)
    ]
    runs = [f"x{unit * count}y" for unit in ("a", "an", "é") for count in range(30, 70)]
    texts = ["\n".join(short_words), " ".join(short_words), " ".join(runs)]
    encoded = codec.encode(make_documents(spark, enumerate(texts)), cached_words=0)
    expected = list(enumerate(map(byte_library.encode_ordinary, texts)))
    assert rows(encoded, "doc_id", "token_ids") == expected


def test_letters_first_regex_matches_reference_word_pattern(spark, codec):
    texts = ["".join(x) for x in product("'strevmldSé1. \n\u2003", repeat=4)]
    actual, expected = (
        regexp_extract_all("text", lit(x), 0)
        for x in (codec._word_pattern, WORD_PATTERN)
    )
    assert (
        spark.createDataFrame(pa.table({"text": texts}))
        .where(actual != expected)
        .take(1)
        == []
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("theran s\n▁é.=0日🙂\x00", max_size=40), min_size=1, max_size=4)
)
def test_prefix_counts_match_sentencepiece(counter, piece_library, texts):
    expected = [
        [len(piece_library.encode(x[:end])) for end in range(len(x) + 1)] for x in texts
    ]
    assert counter.count(pa.array(texts)).to_pylist() == expected


def test_counts_tokens_in_edge_case_and_long_texts(spark, piece_model, piece_library):
    docs_with_counts = with_prefix_counts(
        make_documents(spark, enumerate(TEXTS)), piece_model
    )
    counts = col("prefix_tokens")
    result = rows(
        docs_with_counts.select(
            "doc_id", token_count(counts), token_count(counts, lit(7))
        )
    )
    assert result == [
        (doc_id, len(piece_library.encode(text)), len(piece_library.encode(text[:7])))
        for doc_id, text in enumerate(text or "" for text in TEXTS)
    ]


@pytest.mark.parametrize("budget", [0, 1, 4, 100])
def test_truncation_keeps_longest_prefix_within_budget(
    spark, piece_model, piece_library, budget
):
    text = "international understanding 🙂 matters"
    docs_with_counts = with_prefix_counts(
        make_documents(spark, [(1, text)]), piece_model
    )
    (result,) = docs_with_counts.select(
        truncate_to_token_budget(col("text"), col("prefix_tokens"), budget)
    ).first()
    prefixes = (text[:end] for end in range(len(text), -1, -1))
    assert result == next(x for x in prefixes if len(piece_library.encode(x)) <= budget)


def test_token_counts_match_sentencepiece_on_sample_corpus(
    spark, corpus, sample, piece_library
):
    sizes = [
        (doc_id, len(text.encode()), len(piece_library.encode(text)))
        for doc_id, text in sample
    ]
    assert rows(queries.token_counts(spark, str(corpus))) == [
        (*x, x[2] > 4096) for x in sizes
    ]
