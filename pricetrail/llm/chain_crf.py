"""Training and Viterbi decoding for a binary linear-chain conditional random field (CRF)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pricetrail.llm.batches import sizes_to_offsets
from pricetrail.llm.recurrent import Adam

Features = Sequence[tuple[str, ...]]


@dataclass(frozen=True)
class ChainCrf:
    """Binary CRF with feature ``weights`` for label 1 and ``transitions[label][next_label]`` scores."""

    weights: dict[str, float]
    transitions: list[list[float]]

    @classmethod
    def train(
        cls,
        sequences: Sequence[Features],
        labels: Sequence[Sequence[bool]],
        l2_penalty: float = 0.3,
        num_steps: int = 120,
    ) -> ChainCrf:
        """Fit the model by maximizing the L2-regularized log-likelihood of the labeled sequences."""
        items = [features for sequence in sequences for features in sequence]
        feature_names = sorted({name for features in items for name in features})
        name_to_index = {name: index for index, name in enumerate(feature_names)}
        feature_indices = np.array(
            [name_to_index[name] for item in items for name in sorted(item)], int
        )
        item_indices = np.repeat(
            np.arange(len(items)), [len(features) for features in items]
        )
        targets = np.array([label for sequence in labels for label in sequence], int)
        position_indices = _indices_by_position(
            [len(sequence) for sequence in sequences]
        )
        observed_counts = np.zeros((2, 2))
        for indices in position_indices[1:]:
            np.add.at(observed_counts, (targets[indices - 1], targets[indices]), 1)

        weights = np.zeros(len(feature_names))
        transitions = np.zeros((2, 2))
        optimizer = Adam({"weights": weights, "transitions": transitions}, 0.15)
        for _ in range(num_steps if items else 0):
            scores = np.bincount(item_indices, weights[feature_indices], len(items))
            marginals, expected_counts = compute_marginals(
                scores, transitions, position_indices
            )
            weight_gradient = np.bincount(
                feature_indices, (marginals - targets)[item_indices], len(feature_names)
            )
            optimizer.step(
                {
                    "weights": weight_gradient + l2_penalty * weights,
                    "transitions": expected_counts
                    - observed_counts
                    + l2_penalty * transitions,
                }
            )
        return cls(dict(zip(feature_names, weights.tolist())), transitions.tolist())

    def decode(self, sequence: Features) -> list[bool]:
        """Return the most likely labels. Ties resolve to label 0; unknown features are ignored."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0, score_1, backpointers = 0.0, 0.0, []
        for position, features in enumerate(sequence):
            if position:
                backpointers.append(
                    (
                        score_1 + trans_10 > score_0 + trans_00,
                        score_1 + trans_11 > score_0 + trans_01,
                    )
                )
                score_0, score_1 = max(score_0 + trans_00, score_1 + trans_10), max(
                    score_0 + trans_01, score_1 + trans_11
                )
            score_1 += math.fsum(filter(None, map(self.weights.get, features)))
        labels = [score_1 > score_0] if sequence else []
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, position_indices: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get each item's label 1 probability and expected transition counts.

    ``position_indices[n]`` lists the items at position n, so each step is vectorized over sequences.
    """
    transition_potentials = np.exp(transitions)
    emissions = _normalize_rows(np.exp(np.outer(scores, [-0.5, 0.5])))
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    expected_counts = np.zeros((2, 2))
    for indices in position_indices[1:]:
        forward[indices] = _normalize_rows(
            forward[indices - 1] @ transition_potentials * emissions[indices]
        )
    for indices in position_indices[:0:-1]:
        weighted_backward = emissions[indices] * backward[indices]
        pair_scores = (
            forward[indices - 1, :, None]
            * transition_potentials
            * weighted_backward[:, None, :]
        )
        expected_counts += (
            _normalize_rows(pair_scores.reshape(-1, 4)).sum(axis=0).reshape(2, 2)
        )
        backward[indices - 1] = _normalize_rows(
            weighted_backward @ transition_potentials.T
        )
    return _normalize_rows(forward * backward)[:, 1], expected_counts


def _indices_by_position(lengths: Sequence[int]) -> list[np.ndarray]:
    starts, lengths = sizes_to_offsets(lengths)[:-1], np.array(lengths, int)
    return [
        starts[lengths > position] + position
        for position in range(lengths.max(initial=0))
    ]


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)
