"""Test the toxicity classifier's gradients and its predictions on unseen text."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from pricetrail.llm.queries import toxicity_scores
from pricetrail.llm.recurrent import ForwardPass, init_weights
from pricetrail.llm.toxicity import WINDOW_WORDS, drop_toxic, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_frame,
    prose,
    with_conflicting_columns,
)
from tests.support.results import rows

# Synthetic insults that share a stem.
INSULTS = ["zugbag", "zugface", "zughead", "zugwit", "zugpot"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{prose(40, n)} {INSULTS[n % 5] if n % 4 == 0 else ''} {prose(n % 90, -n)}"
        for n in range(400)
    ]
    labels = [
        (n, int(n % 4 == 0 and n <= 400)) for n in range(400 + len(EDGE_CASE_TEXTS))
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (9999, 1), labels[0]]
    docs = make_documents(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, "x"), (0, texts[0])]
    )
    return fit_toxicity(
        docs,
        with_conflicting_columns(
            make_frame(spark, LABELS_SCHEMA, labels + edge_case_labels)
        ),
    )


def scores(spark, model, texts):
    scored = make_documents(spark, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    return [score for _, score in rows(scored)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {name: x.shape for name, x in init_weights(3, 2, rng).items()}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    logit_grads = np.array([0.7, -1.3])
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, training=True
    ).gradients(logit_grads)

    for values, gradient in [
        (inputs, input_grads),
        *((weights[x], weight_grads[x]) for x in weights),
    ]:
        base_logits = ForwardPass(weights, inputs, mask).logits
        perturbation = 1e-7 * rng.normal(size=values.shape)
        values += perturbation
        loss_delta = logit_grads @ (
            ForwardPass(weights, inputs, mask).logits - base_logits
        )
        values -= perturbation
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-4)


def test_detects_insult_at_any_position_in_long_text(spark, model):
    clean_words = prose(30_000, seed=-1000).split()
    positions = [0, WINDOW_WORDS - 1, WINDOW_WORDS, 17_777, len(clean_words)]
    toxic_texts = [
        " ".join([*clean_words[:i], "ZUGBAG!", *clean_words[i:]]) for i in positions
    ]
    *toxic_scores, clean_score = scores(
        spark, model, [*toxic_texts, " ".join(clean_words)]
    )
    assert min(toxic_scores) > 0.5 > clean_score


def test_detects_unseen_spelling_from_character_features(spark, model):
    assert scores(spark, model, [f"{prose(20, 1)} zugnose"])[0] > 0.5


def test_edge_case_scores_are_in_range_and_blank_texts_score_zero(spark, model):
    result = scores(spark, model, EDGE_CASE_TEXTS)
    assert result[:4] == [0.0] * 4 and all(0 <= score <= 1 for score in result)


def test_drop_toxic_preserves_columns_and_duplicate_rows(spark, model):
    docs = make_documents(
        spark, [(1, "fine"), (1, "fine"), (None, None), (2, f"{prose(9, 9)} zugwit")]
    )
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns and rows(filtered, "doc_id") == [
        (None,),
        (1,),
        (1,),
    ]


def test_empty_training_set_yields_near_zero_scores(spark):
    untrained = fit_toxicity(
        make_documents(spark, []), make_frame(spark, LABELS_SCHEMA, [])
    )
    assert max(scores(spark, untrained, ["zugbag", None])) < 0.01
    assert scores(spark, untrained, []) == []


def test_f1_is_high_on_held_out_documents(spark, corpus):
    data_dir = corpus.with_name("sf0.1")
    scored = toxicity_scores(spark, str(data_dir))
    labelled = scored.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    predicted, toxic = np.array(
        rows(labelled.where("held_out"), "predicted", "toxic")
    ).T
    assert 2 * (predicted & toxic).sum() / (predicted.sum() + toxic.sum()) > 0.85
