"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

Arrays are laid out as (step, feature, window), so that each gate is one contiguous block. Both
directions are batched into the same matrix multiplications along a leading axis of size two.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise weights for ``input_size`` features and ``hidden_size`` units per direction."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


class ForwardPass:
    """A forward pass over a batch of windows. ``mask`` (step, window) is false on padding.

    Attributes:
        logits: The log odds of the positive class for each window.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        training: bool = False,
    ):
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._steps = []
        hidden_size = weights["recurrent"].shape[2]
        states = np.empty((len(inputs), 2, hidden_size, inputs.shape[2]), inputs.dtype)
        state = np.zeros_like(states[0])
        for step, step_input in enumerate(self._inputs):
            input_proj = weights["input"] @ step_input + weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            recurrent_term = hidden_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :] + reset * recurrent_term
            )
            if training:
                self._steps.append((state, reset, update, recurrent_term, candidate))
            states[step] = state = candidate + update * (state - candidate)

        self._states = np.concatenate([states[:, 0], states[::-1, 1]], axis=1)
        attention_scores = np.where(mask, weights["attention"] @ self._states, -np.inf)
        self._focus = np.exp(attention_scores - attention_scores.max(axis=0))
        self._focus /= self._focus.sum(axis=0)
        self._pooled = np.einsum("sw,sfw->fw", self._focus, self._states)
        self.logits = weights["output"] @ self._pooled + weights["offset"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the gradients for the weights and the inputs."""
        weights = self._weights
        states = self._states
        attention = self._focus
        grad_pooled = np.outer(weights["output"], grad_logits)
        grad_attention = np.einsum("sfw,fw->sw", states, grad_pooled)
        grad_scores = attention * (
            grad_attention - (attention * grad_attention).sum(axis=0)
        )
        grad_states = (
            attention[:, None] * grad_pooled
            + grad_scores[:, None] * weights["attention"][:, None]
        )
        grad_forward, grad_backward = np.split(grad_states, 2, axis=1)
        grad_states = np.stack([grad_forward, grad_backward[::-1]], axis=1)

        grad_recurrent = np.zeros_like(weights["recurrent"])
        grad_input_proj, grad_state = [], 0.0
        for grad_step_output, (
            prev_state,
            reset,
            update,
            recurrent_term,
            candidate,
        ) in zip(grad_states[::-1], reversed(self._steps)):
            grad_state = grad_state + grad_step_output
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
            grad_reset = grad_candidate * recurrent_term * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_reset, grad_update, grad_candidate], axis=1)
            )
            grad_hidden_proj = np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset], axis=1
            )
            grad_recurrent += grad_hidden_proj @ prev_state.mT
            grad_state = (
                grad_state * update + weights["recurrent"].mT @ grad_hidden_proj
            )

        grad_input_proj = np.stack(grad_input_proj[::-1])
        grad_weights = {
            "input": (grad_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": grad_recurrent,
            "bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sfw,sw->f", states, grad_scores),
            "output": self._pooled @ grad_logits,
            "offset": grad_logits.sum(keepdims=True),
        }
        grad_inputs = weights["input"].mT @ grad_input_proj
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


@dataclass
class Adam:
    """The Adam optimiser. Updates the weights in place."""

    weights: Weights
    rate: float
    _steps: int = 0
    _moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        step_size = self.rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self._moments.get(name, (0.0, 0.0))
            exp_avg = 0.9 * exp_avg + 0.1 * gradient
            exp_avg_sq = 0.999 * exp_avg_sq + 0.001 * gradient**2
            self._moments[name] = exp_avg, exp_avg_sq
            self.weights[name] -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
