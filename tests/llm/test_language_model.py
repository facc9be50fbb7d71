"""Test that Bloom filter scores match exact-count scores, up to quantisation and rare false positives."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from pricetrail.llm import language_model
from pricetrail.llm.bloom_counts import (
    BLOCK_CELLS,
    get_block_indices,
    build_filter_slice,
    lookup_levels,
)
from pricetrail.llm.language_model import Smoothing, fit_language_model
from pricetrail.llm.queries import language_model_scores
from pricetrail.llm.unigrams import unigram_scores
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose
from tests.support.results import get_physical_plan, rows, watching_plans

TRAINING_TEXTS = [*EDGE_CASE_TEXTS, "one", prose(30_000, 1, vocabulary=40), "x" * 100]
SCORING_ROWS = [
    (None, "ONE É"),
    *enumerate([*TRAINING_TEXTS, prose(200, 2, vocabulary=80), "straße àéî"]),
]


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def reference_score(text, order, smoothing=Smoothing()):
    def extract_ngrams(text):
        padded = ["begin"] * order + tokenize(text)
        ends = range(order + 1, len(padded) + 1)
        return [
            [tuple(padded[end - n : end]) for n in range(1, order + 1)] for end in ends
        ]

    exact_counts = Counter(
        ngram
        for doc in TRAINING_TEXTS
        for ngrams in extract_ngrams(doc)
        for ngram in ngrams
    )
    counts = Counter(
        {
            x: 1.5 * 2 ** (count.bit_length() - 1) - 0.5
            for x, count in exact_counts.items()
        }
    )
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    counts.update({("begin",) * n: len(TRAINING_TEXTS) for n in range(1, order)})
    score = 0
    for unigram, *higher_order_ngrams in extract_ngrams(text):
        probability = (counts[unigram] + 1) / total
        for ngram in higher_order_ngrams:
            context_count = counts[ngram[:-1]]
            weight = (
                smoothing.most_weight
                * context_count
                / (context_count + smoothing.half_weight_count)
            )
            probability = (
                weight * counts[ngram] / (context_count or 1)
                + (1 - weight) * probability
            )
        score += math.log10(probability)
    return score


@pytest.mark.parametrize("broadcast_bytes", [10**9, 0], ids=["broadcast", "joined"])
def test_overprovisioned_filter_matches_quantised_reference_scores(
    spark, broadcast_bytes
):
    model = fit_language_model(
        make_documents(spark, enumerate(TRAINING_TEXTS)), order=3, bits_per_level=4000
    )
    docs = [*SCORING_ROWS, SCORING_ROWS[-1]]
    result = rows(
        model.score(make_documents(spark, docs), broadcast_bytes=broadcast_bytes)
    )
    assert result == [
        (doc_id, pytest.approx(reference_score(text, 3), rel=1e-4))
        for doc_id, text in docs
    ]


def test_non_broadcast_scoring_does_not_explode_ngrams(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_BUNDLE_BYTES", 10_000, raising=False)
    model = fit_language_model(make_documents(spark, enumerate(TRAINING_TEXTS)))
    docs = make_documents(spark, SCORING_ROWS * 2)
    plans = []
    with watching_plans(plans.append):
        joined = model.score(docs, broadcast_bytes=0)
    assert "posexplode" not in "".join([*plans, get_physical_plan(joined)])
    assert rows(joined) == rows(model.score(docs))
    assert model.score(make_documents(spark, []), broadcast_bytes=0).isEmpty()


def test_lookup_levels_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 50_000, np.uint64)
    levels = rng.geometric(0.6, 50_000) - 1
    cells = build_filter_slice(keys, levels, bits_per_level=12)
    estimates = lookup_levels(
        cells, get_block_indices(keys, len(cells) // BLOCK_CELLS), keys
    )
    assert (estimates >= levels).all() and np.mean(estimates > levels) < 0.02


def test_unigram_baseline_is_exact_for_frequent_and_rare_words(spark):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    total = counts.total()

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
            pytest.approx(score, rel=1e-12),
        )

    training_docs = make_documents(spark, enumerate(TRAINING_TEXTS))
    docs = make_documents(spark, SCORING_ROWS * 2)
    result = unigram_scores(training_docs, docs, broadcast_words=42)
    assert rows(result) == [build_expected_row(*doc) for doc in SCORING_ROWS]


def test_empty_training_set_yields_zero_scores(spark):
    empty_docs = make_documents(spark, [])
    docs = make_documents(spark, [(1, "a b")])
    model = fit_language_model(empty_docs)
    assert rows(model.score(docs)) == [(1, 0.0)] and model.score(empty_docs).isEmpty()
    assert rows(unigram_scores(empty_docs, docs)) == [(1, 3, 0, 0, 0.0)]


def test_model_outperforms_baseline_on_held_out_documents(spark, corpus):
    held_out = language_model_scores(spark, str(corpus)).where("held_out")
    score, baseline_score = held_out.selectExpr("sum(score)", "sum(base_score)").first()
    assert baseline_score < score < 0
