"""Gated-attention multiple instance learning over bags of passages (Ilse, Tomczak and Welling, 2018).

Labels are per bag, not per passage. The network embeds each passage, computes attention weights within
each bag, and classifies the weighted sum. Bag `i` consists of rows `offsets[i]:offsets[i + 1]` and must
not be empty.
"""

from dataclasses import dataclass

import numpy as np

from outskirts.llm.words import lengths_to_offsets

Weights = dict[str, np.ndarray]

_EMBEDDING, _ATTENTION = 24, 12
_BATCH_BAGS, _STEPS = 64, 800
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.001
# These three are multiplied together, so their initial gradients are so small that weight decay would
# keep the attention uniform.
_NO_DECAY_WEIGHTS = ("relevance", "gate", "attend")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Activations:
    """Outputs of a forward pass. The first four fields are per passage, and the last two are per bag."""

    embedded: np.ndarray
    relevance: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def init_weights(
    num_features: int, log_odds: float, rng: np.random.Generator
) -> Weights:
    """Initialize random weights that predict the same `log_odds` for every bag."""

    def init_layer(input_dim: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, 0.5 / input_dim**0.5, (input_dim, *output_dims))

    return {
        "embed": init_layer(num_features, _EMBEDDING),
        "embed_bias": np.zeros(_EMBEDDING),
        "relevance": init_layer(_EMBEDDING, _ATTENTION),
        "gate": init_layer(_EMBEDDING, _ATTENTION),
        "attend": init_layer(_ATTENTION),
        "classify": np.zeros(_EMBEDDING),
        "classify_bias": np.array([log_odds]),
    }


def forward(weights: Weights, passages: np.ndarray, offsets: np.ndarray) -> Activations:
    """Run a forward pass on a batch of bags."""
    starts, sizes = offsets[:-1], np.diff(offsets)
    embedded = np.tanh(passages @ weights["embed"] + weights["embed_bias"])
    relevance = np.tanh(embedded @ weights["relevance"])
    gate = sigmoid(embedded @ weights["gate"])
    logits = (relevance * gate) @ weights["attend"]
    attention = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
    attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
    pooled = np.add.reduceat(attention[:, None] * embedded, starts)
    probability = sigmoid(pooled @ weights["classify"] + weights["classify_bias"])
    return Activations(embedded, relevance, gate, attention, pooled, probability)


def compute_gradients(
    weights: Weights, passages: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    activations = forward(weights, passages, offsets)
    sizes = np.diff(offsets)
    error = (activations.probability - labels) / len(labels)
    weighted_error = activations.attention * np.repeat(error, sizes)
    d_logits = weighted_error * (
        activations.embedded @ weights["classify"]
        - np.repeat(activations.pooled @ weights["classify"], sizes)
    )
    d_gated = np.outer(d_logits, weights["attend"])
    d_relevance = d_gated * activations.gate * (1 - activations.relevance**2)
    d_gate = d_gated * activations.relevance * activations.gate * (1 - activations.gate)
    d_embedded = (
        np.outer(weighted_error, weights["classify"])
        + d_relevance @ weights["relevance"].T
        + d_gate @ weights["gate"].T
    )
    d_embedded *= 1 - activations.embedded**2
    return {
        "embed": passages.T @ d_embedded,
        "embed_bias": d_embedded.sum(axis=0),
        "relevance": activations.embedded.T @ d_relevance,
        "gate": activations.embedded.T @ d_gate,
        "attend": d_logits @ (activations.relevance * activations.gate),
        "classify": error @ activations.pooled,
        "classify_bias": error.sum(keepdims=True),
    }


def train(
    passages: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int
) -> Weights:
    """Fit the network with Adam. If either class is missing, it predicts the smoothed positive rate for every bag."""
    rng = np.random.default_rng(seed)
    num_positives = int(labels.sum())
    weights = init_weights(
        passages.shape[1],
        np.log((num_positives + 1) / (len(labels) - num_positives + 1)),
        rng,
    )
    if num_positives in (0, len(labels)):
        return weights
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, _STEPS + 1):
        bags = rng.integers(len(labels), size=_BATCH_BAGS)
        sizes = offsets[bags + 1] - offsets[bags]
        batch_offsets = lengths_to_offsets(sizes)
        rows = np.arange(batch_offsets[-1]) + np.repeat(
            offsets[bags] - batch_offsets[:-1], sizes
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (_STEPS + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, passages[rows], batch_offsets, labels[bags]
        ).items():
            gradient += (
                0 if name in _NO_DECAY_WEIGHTS else _WEIGHT_DECAY * weights[name]
            )
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
