"""Gated attention for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A bag has a variable number of instances and a single label. Each instance is embedded and assigned a learned
attention weight, and the bag is scored from the attention-weighted mean of its embeddings.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

_EMBEDDING, _GATE = 32, 16
_BATCH_SIZE = 128
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 1e-4


class ForwardPass(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``scores`` are per bag; all other fields are per instance."""

    inputs: np.ndarray
    bag: np.ndarray
    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def initialize_weights(num_features: int, seed: int) -> Weights:
    """Initialize random weights with a zero output layer, so every bag initially scores 0.5."""
    rng = np.random.default_rng(seed)
    shapes = {
        "embed": (num_features, _EMBEDDING),
        "content": (_EMBEDDING, _GATE),
        "gate": (_EMBEDDING, _GATE),
        "attend": (_GATE,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    zero_init_sizes = {
        "centre": num_features,
        "embed_bias": _EMBEDDING,
        "score": _EMBEDDING,
        "score_bias": 1,
    }
    return weights | {name: np.zeros(size) for name, size in zero_init_sizes.items()}


def forward(weights: Weights, bags: Sequence[np.ndarray]) -> ForwardPass:
    """Run the forward pass. Each bag must be a non-empty matrix with one row per instance."""
    sizes = [len(bag) for bag in bags]
    offsets = np.cumsum([0, *sizes[:-1]])
    bag_index = np.repeat(np.arange(len(bags)), sizes)
    inputs = np.concatenate(bags) - weights["centre"]
    embedded = np.tanh(inputs @ weights["embed"] + weights["embed_bias"])
    content = np.tanh(embedded @ weights["content"])
    gate = _sigmoid(embedded @ weights["gate"])
    attention_logits = (content * gate) @ weights["attend"]
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, offsets)[bag_index]
    )
    attention /= np.add.reduceat(attention, offsets)[bag_index]
    pooled = np.add.reduceat(attention[:, None] * embedded, offsets)
    scores = _sigmoid(pooled @ weights["score"] + weights["score_bias"])
    return ForwardPass(
        inputs, bag_index, embedded, content, gate, attention, pooled, scores
    )


def compute_gradients(
    weights: Weights, bags: Sequence[np.ndarray], labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    inputs, bag_index, embedded, content, gate, attention, pooled, scores = forward(
        weights, bags
    )
    error = (scores - labels) / len(bags)
    d_pooled = np.outer(error, weights["score"])[bag_index]
    d_attention_logits = attention * (d_pooled * (embedded - pooled[bag_index])).sum(
        axis=1
    )
    d_product = np.outer(d_attention_logits, weights["attend"])
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_embedded = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_preactivation = d_embedded * (1 - embedded**2)
    return {
        "embed": inputs.T @ d_preactivation,
        "embed_bias": d_preactivation.sum(axis=0),
        "content": embedded.T @ d_content,
        "gate": embedded.T @ d_gate,
        "attend": d_attention_logits @ (content * gate),
        "score": error @ pooled,
        "score_bias": error.sum(keepdims=True),
    }


def fit(
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    num_features: int,
    steps: int,
    seed: int,
) -> Weights:
    """Train on 0/1 labels using Adam with linear learning rate decay. Return initial weights if ``bags`` is empty."""
    weights = initialize_weights(num_features, seed)
    if not bags:
        return weights
    weights["centre"] = np.mean(
        [bag.mean(axis=0, dtype=np.float64) for bag in bags], axis=0
    )
    rng = np.random.default_rng(seed)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        batch = rng.choice(len(bags), min(_BATCH_SIZE, len(bags)), replace=False)
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, [bags[index] for index in batch], labels[batch]
        ).items():
            gradient += _WEIGHT_DECAY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
