"""Network inputs for each word: a whole-word embedding concatenated with a subword embedding.

The subword embedding sums the embeddings of the word's prefixes, suffixes and inner character
n-grams, so an out-of-vocabulary word still gets a vector close to those of similar spellings.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetrail.llm.batches import (
    TokenizedTexts,
    chunks,
    extend_hash,
    mix64,
    sizes_to_offsets,
    tokenize_alphanumeric,
    concat_ranges,
    run_starts,
)

WORD_EMBEDDING_DIM = 4
INPUT_DIM = 12

_INNER_NGRAM_LENGTH = 4
_AFFIX_LENGTHS = range(3, 9)

# Features are 40-bit hashes, leaving room to pack in a text index. The low bit flags a whole word.
_FEATURE_BITS = 40
_MAX_COMMON_FEATURES = 2000
_MAX_INFORMATIVE_FEATURES = 50_000
_TRAINING_CHUNK_BYTES = 512 * 1024

# The leak accounts for positive labels that no feature explains. Smoothing discounts features seen
# in so few positive texts that the association may be due to chance.
_LEAK_PROBABILITY = 0.03
_SMOOTHING_PSEUDOCOUNT = 4


class EmbeddingBags(NamedTuple):
    """Embedding indices grouped by word: word ``i`` has ``rows[offsets[i]:offsets[i + 1]]``."""

    rows: np.ndarray
    offsets: np.ndarray

    def take(self, word_ids: np.ndarray) -> EmbeddingBags:
        sizes = self.offsets[word_ids + 1] - self.offsets[word_ids]
        return EmbeddingBags(
            self.rows[concat_ranges(self.offsets[word_ids], sizes)],
            sizes_to_offsets(sizes),
        )

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


@dataclass
class Embeddings:
    """An embedding ``table`` with one column per known feature. Unknown features are ignored."""

    features: np.ndarray
    table: np.ndarray

    @classmethod
    def for_sample(
        cls, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
    ) -> Embeddings:
        """Initialize embeddings for the sample's most frequent and most predictive features.

        Labels do not identify the words responsible, and gradient descent alone would overfit rare
        words. The first word or subword dimension therefore starts at the feature's noisy-OR weight.
        """
        features, doc_freq, positive_doc_freq = _count_features(texts, labels)
        is_candidate = (positive_doc_freq >= 2) & (
            positive_doc_freq > (0.3 + 0.7 * labels.mean()) * doc_freq
        )
        weights = np.zeros(len(features))
        positive_texts = texts.filter(labels == 1)
        weights[is_candidate] = _fit_noisy_or_weights(
            positive_texts, features[is_candidate], doc_freq[is_candidate]
        )

        informative = np.argsort(-weights, kind="stable")[:_MAX_INFORMATIVE_FEATURES]
        common = np.argsort(-doc_freq, kind="stable")[:_MAX_COMMON_FEATURES]
        selected = np.union1d(informative[weights[informative] > 0.01], common)
        embeddings = cls(
            features[selected],
            rng.normal(0, 0.01, (INPUT_DIM, len(selected))).astype(np.float32),
        )
        embeddings.table[[0, WORD_EMBEDDING_DIM]] = weights[selected]
        embeddings.table *= embeddings.sides()
        return embeddings

    def sides(self) -> np.ndarray:
        """Return a mask of active entries: leading dimensions for words, the rest for subwords."""
        return (np.arange(INPUT_DIM) < WORD_EMBEDDING_DIM)[:, None] == (
            self.features & 1
        ).astype(bool)

    def bags(self, words: np.ndarray) -> EmbeddingBags:
        """Look up the embedding indices of each word's known features."""
        features, word_ids = _extract_features(words)
        indices = _lookup_feature_indices(features, self.features)
        return _group_into_bags(
            indices[indices >= 0], word_ids[indices >= 0], len(words)
        )

    def vectors(self, bags: EmbeddingBags) -> np.ndarray:
        """Sum the embeddings in each bag, returning one row per word."""
        word_ids = bags.owners
        num_words = len(bags.offsets) - 1
        sums = [
            np.bincount(word_ids, dim_values[bags.rows], num_words)
            for dim_values in self.table
        ]
        return np.stack(sums, axis=1, dtype=np.float32)

    def gradient(self, bags: EmbeddingBags, vector_grads: np.ndarray) -> np.ndarray:
        """Backpropagate the loss gradient from :meth:`vectors` to the embedding table."""
        word_ids = bags.owners
        num_features = len(self.features)
        sums = [
            np.bincount(bags.rows, dim_grads[word_ids], num_features)
            for dim_grads in vector_grads.T
        ]
        return np.stack(sums, dtype=np.float32) * self.sides()


def _extract_features(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed word and subword features, and the word index of each feature."""
    delimited = "".join(("<", "><".join(words), ">")) if len(words) else ""
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    starts = np.flatnonzero(code_points == ord("<"))
    sizes = np.diff(starts, append=len(code_points))
    char_word_ids = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    positions = np.arange(len(code_points)) - starts[char_word_ids]

    word_hashes = np.add.reduceat(
        mix64(code_points + (positions.astype(np.uint64) << 32)), starts
    )
    hashes = [word_hashes]
    word_ids = [char_word_ids[starts]]
    ngrams = code_points
    for length in range(2, _AFFIX_LENGTHS.stop):
        ngrams = extend_hash(ngrams[:-1], code_points[length - 1 :])
        if length == _INNER_NGRAM_LENGTH:
            ngram_starts = np.flatnonzero(positions + length <= sizes[char_word_ids])
        elif length in _AFFIX_LENGTHS:
            is_longer = sizes > length
            ngram_starts = np.concatenate(
                [starts[is_longer], (starts + sizes - length)[is_longer]]
            )
        else:
            continue
        hashes.append(ngrams[ngram_starts])
        word_ids.append(char_word_ids[ngram_starts])
    features = (mix64(np.concatenate(hashes)) >> (65 - _FEATURE_BITS) << 1).view(
        np.int64
    )
    features[: len(words)] |= 1
    return features, np.concatenate(word_ids)


def _lookup_feature_indices(features: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    return pc.index_in(features, pa.array(vocabulary)).fill_null(-1).to_numpy()


def _group_into_bags(
    values: np.ndarray, word_ids: np.ndarray, num_words: int
) -> EmbeddingBags:
    order = np.argsort(word_ids, kind="stable")
    return EmbeddingBags(
        values[order], sizes_to_offsets(np.bincount(word_ids, minlength=num_words))
    )


def _text_feature_pairs(
    words: TokenizedTexts, bags: EmbeddingBags
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature) pairs from the bags of each text's words."""
    token_bags = bags.take(words.codes)
    text_ids = np.repeat(
        np.arange(len(words.counts)), np.diff(token_bags.offsets[words.offsets])
    )
    pairs = np.sort(text_ids << _FEATURE_BITS | token_bags.rows)
    return np.divmod(pairs[run_starts(pairs)], 1 << _FEATURE_BITS)


def _count_features(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted features with their overall and positive-class document frequencies."""
    running_counts, num_texts = [], 0
    for chunk in chunks(texts, _TRAINING_CHUNK_BYTES):
        words = tokenize_alphanumeric(chunk)
        bags = _group_into_bags(*_extract_features(words.distinct), len(words.distinct))
        text_ids, features = _text_feature_pairs(words, bags)
        chunk_counts = pa.table(
            {
                "feature": features,
                "all": np.ones_like(text_ids),
                "1": labels[num_texts + text_ids],
            }
        )
        by_feature = pa.concat_tables([*running_counts, chunk_counts]).group_by(
            "feature", use_threads=False
        )
        sums = by_feature.aggregate([("all", "sum"), ("1", "sum")])
        running_counts, num_texts = [
            sums.rename_columns(chunk_counts.column_names)
        ], num_texts + len(chunk)
    return tuple(
        column.to_numpy() for column in running_counts[0].sort_by("feature").columns
    )


def _fit_noisy_or_weights(
    positive_texts: pa.Array, features: np.ndarray, doc_freq: np.ndarray
) -> np.ndarray:
    """Fit each feature's weight in a noisy-OR model by expectation maximisation.

    Each positive label is attributed to the features that best explain it, so a feature that only
    co-occurs with a predictive one gets no weight.
    """
    text_ids, feature_ids, num_texts = [np.zeros(0, int)], [np.zeros(0, int)], 0
    candidates = Embeddings(features, np.zeros((INPUT_DIM, 0)))
    for chunk in chunks(positive_texts, _TRAINING_CHUNK_BYTES):
        words = tokenize_alphanumeric(chunk)
        chunk_text_ids, chunk_feature_ids = _text_feature_pairs(
            words, candidates.bags(words.distinct)
        )
        text_ids.append(num_texts + chunk_text_ids)
        feature_ids.append(chunk_feature_ids)
        num_texts += len(chunk)
    text_ids, feature_ids = np.concatenate(text_ids), np.concatenate(feature_ids)

    # Initialize in proportion to support so a cluster of near-duplicates does not look predictive.
    support = np.bincount(feature_ids, minlength=len(features))
    probs = 0.5 * support / max(support.max(initial=0), 1)
    shrinkage = support / (support + _SMOOTHING_PSEUDOCOUNT)
    for _ in range(60):
        text_probs = -np.expm1(
            np.bincount(text_ids, np.log1p(-probs)[feature_ids], num_texts)
            - _LEAK_PROBABILITY
        )
        expected_counts = probs * np.bincount(
            feature_ids, 1 / text_probs[text_ids], len(features)
        )
        probs = expected_counts * shrinkage / (doc_freq + 2)
        text_ids, feature_ids = (
            ids[probs[feature_ids] > 1e-7] for ids in (text_ids, feature_ids)
        )
    return -np.log1p(-probs)
