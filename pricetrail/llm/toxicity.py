"""Toxicity scores from a recurrent network that reads every overlapping window of a text.

A text is as toxic as its worst window, so one insult in a long text is not averaged away. Labels
belong to whole texts, so training picks, again and again, the windows that the network itself
suspects. One task fits the network on a bounded sample. All rows are scored without a shuffle.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from pricetrail.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    tokenize_alphanumeric,
    concat_ranges,
    text_udf,
)
from pricetrail.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from pricetrail.llm.word_inputs import INPUT_DIM, WORD_EMBEDDING_DIM, Embeddings
from pricetrail.sources.scratch import checkpointed

WINDOW_WORDS = 48
WINDOW_STRIDE = 40

_SAMPLE_SCHEMA = pa.schema({"text": pa.string(), "label": pa.int64()})
_HIDDEN_UNITS = 8
_SCORING_BATCH_SIZE = 512
_CHUNK_BYTES = 4 * 1024 * 1024
_SELECTION_ROUNDS = 3
_STEPS_PER_ROUND = 100
_WINDOWS_PER_STEP = 48
_LABEL_NOISE_RATE = 0.1
_CLEAN_PER_TOXIC = 3

# Noise on the word vectors keeps the network from knowing a training text by faint details.
_INPUT_NOISE = 0.05


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_rows: int = 8000,
    sample_bytes: int = 12 * 1024 * 1024,
) -> ToxicityModel:
    """Learn from a sample of the labelled texts, chosen by their hashes.

    Each class gets half of ``sample_rows`` and ``sample_bytes``. Copies of a text count once, as
    toxic if any is. Null keys, empty texts and labels other than 0 and 1 teach nothing. Without
    any toxic example, every text scores near 0.
    """

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_pylist(
            [row for x in batches for row in x.to_pylist()], _SAMPLE_SCHEMA
        )
        model = ToxicityModel.train(
            sample["text"].combine_chunks(), sample["label"].to_numpy()
        )
        yield pa.record_batch({"model": [model.to_bytes()]})

    chosen = _sample_labelled_texts(
        docs, labels, key, text, label, sample_rows // 2, sample_bytes // 2
    )
    trained = (
        chosen.repartition(1)
        .sortWithinPartitions("digest")
        .mapInArrow(train, "model binary")
    )
    if found := trained.collect():
        return ToxicityModel.from_bytes(found[0].model)
    return ToxicityModel.train(pa.array([], pa.string()), np.zeros(0, int))


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted network. It has at most some 52,000 embeddings, or about 3 MB."""

    embeddings: Embeddings
    weights: Weights

    @classmethod
    def train(cls, texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
        """Learn from texts in memory and their labels, 1 for toxic."""
        random = np.random.default_rng(seed)
        weights = init_weights(INPUT_DIM, _HIDDEN_UNITS, random)
        windows = _Windows(tokenize_alphanumeric(texts))
        if not labels[windows.owners].any():
            weights["offset"] -= 10
            return cls(
                Embeddings(np.zeros(0, np.int64), np.zeros((INPUT_DIM, 0))), weights
            )
        model = cls(Embeddings.for_sample(texts, labels, random), weights)
        model._descend(windows, labels[windows.owners], random)
        return model

    @classmethod
    def from_bytes(cls, content: bytes) -> ToxicityModel:
        """The model that :meth:`to_bytes` stored."""
        arrays = dict(np.load(io.BytesIO(content)))
        return cls(Embeddings(arrays.pop("features"), arrays.pop("table")), arrays)

    def to_bytes(self) -> bytes:
        """All weights in NumPy's ``.npz`` format, to be kept for later runs."""
        content = io.BytesIO()
        np.savez(content, **vars(self.embeddings), **self.weights)
        return content.getvalue()

    def score(self, text: Column) -> Column:
        """From 0 to 1, how likely the whole text is toxic. Null or without words it scores 0."""
        return text_udf(lambda: self.score_texts, "double", _CHUNK_BYTES)(text)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """The :meth:`score` of texts in memory."""
        windows = _Windows(tokenize_alphanumeric(texts))
        vectors = self.embeddings.vectors(self.embeddings.bags(windows.words.distinct))
        scores = np.zeros(len(texts))
        np.maximum.at(scores, windows.owners, self._chances(windows, vectors))
        return pa.array(scores)

    def _chances(self, windows: _Windows, vectors: np.ndarray) -> np.ndarray:
        logits = np.empty(len(windows.owners))
        for start in range(0, len(logits), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            codes, filled = windows.content(batch)
            logits[batch] = ForwardPass(
                self.weights, _inputs(vectors, codes, filled), filled
            ).logits
        return sigmoid(logits)

    def _descend(
        self, windows: _Windows, labels: np.ndarray, random: np.random.Generator
    ) -> None:
        """Fit all weights and embeddings. ``labels`` has, for each window, that of its text."""
        embeddings = self.embeddings
        bags = embeddings.bags(windows.words.distinct)
        network = Adam(self.weights, 0.02)
        table = Adam({"table": embeddings.table}, 0.0003)
        for pick in range(_SELECTION_ROUNDS):
            vectors = embeddings.vectors(bags)
            if pick:
                chances = self._chances(windows, vectors)
            else:
                codes, filled = windows.content(slice(None))
                evidence = (vectors[:, 0] + vectors[:, WORD_EMBEDDING_DIM])[
                    codes
                ] * filled
                chances = -np.expm1(-evidence.sum(axis=0))
            shares = windows.training_shares(chances, labels)
            for batch in random.choice(
                len(shares), (_STEPS_PER_ROUND, _WINDOWS_PER_STEP), p=shares
            ):
                codes, filled = windows.content(batch)
                used, codes = np.unique(codes, return_inverse=True)
                held = bags.take(used)
                noise = _INPUT_NOISE * random.standard_normal(
                    (len(used), INPUT_DIM), np.float32
                )
                inputs = _inputs(embeddings.vectors(held) + noise, codes, filled)
                applied = ForwardPass(self.weights, inputs, filled, training=True)
                errors = _noisy_log_loss_gradient(
                    sigmoid(applied.logits), labels[batch]
                ) / len(batch)
                of_weights, of_inputs = applied.gradients(errors.astype(np.float32))
                of_vectors = np.zeros((len(used), INPUT_DIM), np.float32)
                np.add.at(of_vectors, codes[filled], of_inputs.mT[filled])
                network.step(of_weights)
                table.step({"table": embeddings.gradient(held, of_vectors)})


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """The rows that score below the threshold, with all their columns, repeated ones included."""
    return docs.where(model.score(col(text)) < threshold)


class _Windows:
    """Overlapping windows that cover all words of some texts. ``owners`` has each one's text."""

    def __init__(self, words: TokenizedTexts):
        self.words = words
        beyond_first = np.maximum(words.counts - WINDOW_WORDS, 0)
        counts = (words.counts > 0) + (
            beyond_first + WINDOW_STRIDE - 1
        ) // WINDOW_STRIDE
        self.owners = np.repeat(np.arange(len(counts)), counts)
        nth = concat_ranges(np.zeros_like(counts), counts)
        self._starts = words.offsets[self.owners] + nth * WINDOW_STRIDE
        self._ends = words.offsets[self.owners + 1]

    def content(self, chosen: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word codes of some windows as (step, window), and where they are no padding."""
        places = self._starts[chosen] + np.arange(WINDOW_WORDS)[:, None]
        ends = self._ends[chosen]
        return self.words.codes[np.minimum(places, ends - 1)], places < ends

    def training_shares(self, chances: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """How often to learn from each window: a class's texts alike, and their suspects first."""
        weights = chances**2 + 1e-9
        weights /= np.bincount(self.owners, weights)[self.owners]
        weights *= (
            np.where(labels == 1, 1, _CLEAN_PER_TOXIC)
            / np.bincount(labels, weights)[labels]
        )
        return weights / weights.sum()


def _noisy_log_loss_gradient(chances: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The gradient of the log loss in the logits, if a share of the labels is simply wrong."""
    trust = np.where(labels == 1, 1 - _LABEL_NOISE_RATE, _LABEL_NOISE_RATE)
    return chances - chances * trust / (chances * trust + (1 - chances) * (1 - trust))


def _inputs(vectors: np.ndarray, codes: np.ndarray, filled: np.ndarray) -> np.ndarray:
    inputs = vectors.take(codes, axis=0)
    inputs[~filled] = 0
    return inputs.mT


def _sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    rows: int,
    size: int,
) -> DataFrame:
    """Distinct labelled texts: of each class at most so many ``rows``, of ``size`` bytes in all."""
    texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    texts = texts.withColumns(
        {"digest": xxhash64("text"), "bytes": octet_length("text")}
    )
    marks = labels.select(
        col(key).alias("key"), col(label).cast("bigint").alias("label")
    )
    usable = texts.where(col("bytes").between(1, size))
    labelled = usable.join(marks.where("label IN (0, 1)").distinct(), "key")
    listed = checkpointed(
        labelled.groupBy("digest", "bytes").agg(F.max("label").alias("label"))
    )

    chosen = []
    for value in (0, 1):
        first = (
            listed.where(col("label") == value).orderBy("digest").limit(rows).toArrow()
        )
        chosen.append(
            first.filter(sizes_to_offsets(first["bytes"].to_numpy())[1:] <= size)
        )
    wanted = broadcast(docs.sparkSession.createDataFrame(pa.concat_tables(chosen)))
    return (
        usable.join(wanted, ["digest", "bytes"])
        .select("digest", "text", "label")
        .distinct()
    )
