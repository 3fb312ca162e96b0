"""A multiple-instance learning classifier with gated attention pooling (Ilse, Tomczak and Welling, 2018).

Each instance ``x`` is encoded as ``h = tanh(x W)``, and weighted by the softmax, over its bag, of
``(tanh(h V) * sigmoid(h U)) w``. A logistic output layer scores the weighted sum. Only bags have labels.
"""

from typing import NamedTuple

import numpy as np

from clickloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)

ENCODING_WIDTH = 24
ATTENTION_WIDTH = 12
BAGS_PER_BATCH = 64

Weights = dict[str, np.ndarray]


class Activations(NamedTuple):
    """Per-instance and per-bag activations from a forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights with a zero output layer, so every bag initially scores 0.5."""
    shapes = {
        "encoder": (num_features, ENCODING_WIDTH),
        "content": (ENCODING_WIDTH, ATTENTION_WIDTH),
        "gate": (ENCODING_WIDTH, ATTENTION_WIDTH),
        "attention": (ATTENTION_WIDTH,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {
        **weights,
        "encoder_bias": np.zeros(ENCODING_WIDTH),
        "output": np.zeros(ENCODING_WIDTH),
        "bias": np.zeros(1),
    }


def forward(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray
) -> Activations:
    """Run the forward pass. Every bag must contain at least one instance."""
    bag_indices = offsets_to_parent_indices(offsets)
    encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    scores = (content * gate) @ weights["attention"]
    attention = np.exp(scores - np.maximum.reduceat(scores, offsets[:-1])[bag_indices])
    attention /= segment_sums(attention, offsets)[bag_indices]
    pooled = segment_sums(attention[:, None] * encoded, offsets)
    probability = _sigmoid(pooled @ weights["output"] + weights["bias"])
    return Activations(encoded, content, gate, attention, pooled, probability)


def compute_gradients(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    encoded, content, gate, attention, pooled, probability = forward(
        weights, instances, offsets
    )
    bag_indices = offsets_to_parent_indices(offsets)
    d_logits = (probability - labels) / len(labels)
    d_pooled = d_logits[bag_indices, None] * weights["output"]
    d_scores = attention * (d_pooled * (encoded - pooled[bag_indices])).sum(axis=1)
    d_product = d_scores[:, None] * weights["attention"]
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_preactivation = d_encoded * (1 - encoded**2)
    return {
        "encoder": instances.T @ d_preactivation,
        "encoder_bias": d_preactivation.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_scores,
        "output": pooled.T @ d_logits,
        "bias": d_logits.sum(keepdims=True),
    }


def fit(
    instances: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    steps: int,
    learning_rate: float = 0.02,
    l2_penalty: float = 1e-3,
) -> Weights:
    """Train with Adam, linear learning rate decay and L2 regularization. Training is deterministic."""
    rng = np.random.default_rng(0)
    weights = init_weights(instances.shape[1], rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1 if len(labels) else 0):
        bags = rng.integers(len(labels), size=BAGS_PER_BATCH)
        sizes = offsets[bags + 1] - offsets[bags]
        batch = instances[concat_ranges(offsets[bags], sizes)].astype(np.float64)
        for name, gradient in compute_gradients(
            weights, batch, lengths_to_offsets(sizes), labels[bags]
        ).items():
            if not name.endswith("bias"):
                gradient += l2_penalty * weights[name]
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8)
            )
            weights[name] -= learning_rate * (1 - (step - 1) / steps) * update
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
