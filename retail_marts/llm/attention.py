"""Gated attention over bags of instances, trained on bag-level labels.

An instance x is encoded as h = tanh(E x + e). Its attention weight is the softmax, within its bag, of
w . (tanh(V h) * sigmoid(U h)), and the bag is scored by logistic regression on the weighted sum of its h.
See Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", 2018.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from retail_marts.llm.batches import lengths_to_offsets, concat_ranges

ENCODED_SIZE, ATTENTION_SIZE = 24, 12
STEPS, BAGS_PER_STEP = 1200, 48
LEARNING_RATE, WEIGHT_DECAY = 0.01, 3e-3


class GatedAttention(NamedTuple):
    """Network weights. Input bags are contiguous row ranges delimited by `offsets` and must be non-empty."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, rng: np.random.Generator) -> GatedAttention:
        """Return a randomly initialized network with a zero head, which scores every bag 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=shape[0] ** -0.5, size=shape)

        content, gate = (init_weights(ENCODED_SIZE, ATTENTION_SIZE) for _ in range(2))
        encoder = init_weights(n_features, ENCODED_SIZE)
        relevance = init_weights(ATTENTION_SIZE)
        return cls(
            encoder,
            np.zeros(ENCODED_SIZE),
            content,
            gate,
            relevance,
            np.zeros(ENCODED_SIZE),
            np.zeros(1),
        )

    def score(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention weight within its bag."""
        *_, attention, _, scores = self._forward(instances, offsets)
        return scores, attention

    def gradient(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        encoded, content, gate, attention, pooled, scores = self._forward(
            instances, offsets
        )
        bag_sizes = np.diff(offsets)
        grad_logits = (scores - labels) / len(labels)
        weighted_grad = attention * np.repeat(grad_logits, bag_sizes)
        grad_relevance = weighted_grad * (
            encoded @ self.head - np.repeat(pooled @ self.head, bag_sizes)
        )
        grad_gated = np.outer(grad_relevance, self.relevance)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(weighted_grad, self.head)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_encoded *= 1 - encoded**2
        return GatedAttention(
            encoder=instances.T @ grad_encoded,
            encoder_bias=grad_encoded.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            relevance=grad_relevance @ (content * gate),
            head=grad_logits @ pooled,
            head_bias=grad_logits.sum(keepdims=True),
        )

    def _forward(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        bag_starts = offsets[:-1]
        bag_sizes = np.diff(offsets)
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        relevance = (content * gate) @ self.relevance
        attention = np.exp(
            relevance - np.repeat(np.maximum.reduceat(relevance, bag_starts), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        return (
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.head + self.head_bias),
        )


def fit_gated_attention(
    instances: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    scales: np.ndarray,
    seed: int = 0,
) -> GatedAttention:
    """Train with Adam on random mini-batches of whole bags. Return an untrained network if there are no bags.

    During training, features are centered and divided by `scales`, so a larger scale regularizes a feature
    more strongly. This normalization is folded into the returned network, which takes raw features.
    """
    rng = np.random.default_rng(seed)
    network = GatedAttention.untrained(instances.shape[1], rng)
    if not len(labels):
        return network
    feature_means = instances.mean(axis=0, dtype=float)
    bag_sizes = np.diff(offsets)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        bag_indices = rng.choice(
            len(labels), min(len(labels), BAGS_PER_STEP), replace=False
        )
        batch = (
            instances[concat_ranges(offsets[bag_indices], bag_sizes[bag_indices])]
            - feature_means
        ) / scales
        gradients = network.gradient(
            batch, lengths_to_offsets(bag_sizes[bag_indices]), labels[bag_indices]
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            grad += WEIGHT_DECAY * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    encoder = network.encoder / scales[:, None]
    return network._replace(
        encoder=encoder, encoder_bias=network.encoder_bias - feature_means @ encoder
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
