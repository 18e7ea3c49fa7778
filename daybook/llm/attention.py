"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A *bag* is a matrix with one row of features per instance, and only bags have labels. An instance
``x`` is encoded as ``h = tanh(x E + e)``, and its attention is ``exp(tanh(h V) * sigmoid(h U) w)``.
The bag's score is ``sigmoid(z c + b)``, where ``z`` is the attention-weighted mean of all ``h``.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_BAGS_PER_STEP = 48
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05
# Adam's moment decay rates (beta1, beta2) and epsilon, which damps updates for small gradients.
_FAST, _SLOW, _FLOOR = 0.9, 0.999, 1e-4


class ForwardPass(NamedTuple):
    """Per-instance activations from the forward pass."""

    encoding: np.ndarray
    relevance: np.ndarray
    gate: np.ndarray
    attention: np.ndarray


class GatedAttention(NamedTuple):
    """The weights of the network."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    relevance: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray

    def attend(self, instances: np.ndarray) -> ForwardPass:
        """Compute encodings and attention. Attention is bounded, so it can be summed in batches."""
        encoding = np.tanh(instances @ self.encoder + self.encoder_bias)
        relevance = np.tanh(encoding @ self.relevance)
        gate = _sigmoid(encoding @ self.gate)
        return ForwardPass(
            encoding, relevance, gate, np.exp((relevance * gate) @ self.attention)
        )

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for attention-pooled encodings."""
        return _sigmoid(pooled @ self.classifier + self.bias)

    def gradient(
        self, bags: Sequence[np.ndarray], labels: np.ndarray
    ) -> "GatedAttention":
        """Compute the gradient of the mean cross-entropy loss over a batch of bags."""
        sizes = np.array([len(bag) for bag in bags])
        offsets = np.cumsum(sizes) - sizes
        bag_indices = np.repeat(np.arange(len(bags)), sizes)
        instances = np.vstack(bags, dtype=np.float64)
        encoding, relevance, gate, attention = self.attend(instances)
        attention_weights = (
            attention / np.add.reduceat(attention, offsets)[bag_indices]
        )[:, None]
        pooled = np.add.reduceat(attention_weights * encoding, offsets)

        error = (self.score(pooled) - labels) / len(bags)
        weighted_error = attention_weights * error[bag_indices, None]
        d_attention = (
            weighted_error
            * ((encoding - pooled[bag_indices]) @ self.classifier)[:, None]
        )
        d_relevance = d_attention * self.attention * gate * (1 - relevance**2)
        d_gate = d_attention * self.attention * relevance * gate * (1 - gate)
        d_encoding = (
            weighted_error * self.classifier
            + d_relevance @ self.relevance.T
            + d_gate @ self.gate.T
        ) * (1 - encoding**2)
        return GatedAttention(
            encoder=instances.T @ d_encoding,
            encoder_bias=d_encoding.sum(axis=0),
            relevance=encoding.T @ d_relevance,
            gate=encoding.T @ d_gate,
            attention=(relevance * gate * d_attention).sum(axis=0),
            classifier=pooled.T @ error,
            bias=error.sum(keepdims=True),
        )


def init_model(feature_count: int, seed: int = 0) -> GatedAttention:
    """Return a randomly initialised network that scores every bag 0.5."""
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape) / np.sqrt(shape[0])

    return GatedAttention(
        encoder=init_weights(feature_count, _ENCODING_SIZE),
        encoder_bias=np.zeros(_ENCODING_SIZE),
        relevance=init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        gate=init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        attention=init_weights(_ATTENTION_SIZE),
        classifier=np.zeros(_ENCODING_SIZE),
        bias=np.zeros(1),
    )


def train(
    initial_model: GatedAttention,
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
) -> GatedAttention:
    """Train all weights with AdamW on random mini-batches, decaying the learning rate linearly."""
    rng = np.random.default_rng(seed)
    model = GatedAttention(*map(np.copy, initial_model))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.choice(
            len(bags), min(len(bags), _BAGS_PER_STEP), replace=False
        )
        grads = model.gradient([bags[i] for i in batch_indices], labels[batch_indices])
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, grad, m, v in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            m += (1 - _FAST) * (grad - m)
            v += (1 - _SLOW) * (grad**2 - v)
            scale = (1 - _FAST**step) * (np.sqrt(v / (1 - _SLOW**step)) + _FLOOR)
            weights -= learning_rate * (m / scale + _WEIGHT_DECAY * weights)
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
