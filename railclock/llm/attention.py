"""A gated attention network over bags of passages.

Based on Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning"::

    h = tanh(x E + e)                            for each passage
    a = softmax((tanh(h V) * sigmoid(h U)) w)    over the passages of a document
    score = sigmoid(sum(a * h) c + b)
"""

from typing import NamedTuple

import numpy as np

from railclock.llm.passages import NUM_FEATURES, Bags

HIDDEN_DIM = 24
ATTENTION_DIM = 12

TRAINING_STEPS = 500
BATCH_SIZE = 96
LEARNING_RATE = 0.03
WEIGHT_DECAY = 1e-4

# Adam's moment decay rates (beta1, beta2), and the epsilon that prevents division by zero.
FIRST_DECAY = 0.9
SECOND_DECAY = 0.999
EPSILON = 1e-8


class Activations(NamedTuple):
    """Forward pass outputs: four per-passage arrays followed by two per-document arrays."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class AttentionModel(NamedTuple):
    """The weights of the network."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    def forward(self, bags: Bags) -> Activations:
        """Encode the passages, apply attention pooling per document, and score the documents."""
        starts = bags.starts[:-1]
        sizes = np.diff(bags.starts)
        hidden = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(hidden @ self.content)
        gate = _sigmoid(hidden @ self.gate)
        energy = (content * gate) @ self.attention
        weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        attention = weight / np.repeat(np.add.reduceat(weight, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        score = _sigmoid(pooled @ self.classifier + self.classifier_bias)
        return Activations(hidden, content, gate, attention, pooled, score)

    def gradient(self, bags: Bags, labels: np.ndarray) -> "AttentionModel":
        """Compute the gradient of the mean cross-entropy loss. ``d_x`` denotes dLoss/dx."""
        hidden, content, gate, attention, pooled, score = self.forward(bags)
        doc_idx = np.repeat(np.arange(len(labels)), np.diff(bags.starts))
        d_logit = (score - labels) / len(labels)
        d_energy = (
            attention
            * d_logit[doc_idx]
            * ((hidden - pooled[doc_idx]) @ self.classifier)
        )
        d_product = np.outer(d_energy, self.attention)
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_hidden = np.outer(attention * d_logit[doc_idx], self.classifier)
        d_hidden += d_content @ self.content.T + d_gate @ self.gate.T
        d_encoded = d_hidden * (1 - hidden**2)
        return AttentionModel(
            encoder=bags.features.T @ d_encoded,
            encoder_bias=d_encoded.sum(axis=0),
            content=hidden.T @ d_content,
            gate=hidden.T @ d_gate,
            attention=d_energy @ (content * gate),
            classifier=d_logit @ pooled,
            classifier_bias=d_logit.sum(keepdims=True),
        )


def fit_attention(bags: Bags, labels: np.ndarray, seed: int = 0) -> AttentionModel:
    """Train the network on document labels with Adam.

    If either class is missing, the model always predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    model = AttentionModel(
        encoder=init_weights(NUM_FEATURES, HIDDEN_DIM),
        encoder_bias=np.zeros(HIDDEN_DIM),
        content=init_weights(HIDDEN_DIM, ATTENTION_DIM),
        gate=init_weights(HIDDEN_DIM, ATTENTION_DIM),
        attention=init_weights(ATTENTION_DIM),
        classifier=np.zeros(HIDDEN_DIM),
        classifier_bias=np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)]),
    )
    if len(np.unique(labels)) < 2:
        return model
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in model]
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        gradient = model.gradient(bags.select(batch_indices), labels[batch_indices])
        bias_correction = (1 - SECOND_DECAY**step) ** 0.5 / (1 - FIRST_DECAY**step)
        step_size = LEARNING_RATE * (1 - (step - 1) / TRAINING_STEPS) * bias_correction
        for param, grad, (first_moment, second_moment) in zip(model, gradient, moments):
            grad += WEIGHT_DECAY * param
            first_moment += (1 - FIRST_DECAY) * (grad - first_moment)
            second_moment += (1 - SECOND_DECAY) * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + EPSILON)
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
