"""Gated attention over bags of instances (Ilse, Tomczak and Welling, 2018), with its gradient."""

import math
from typing import NamedTuple

import numpy as np

from logloom.llm.arrays import offsets_to_row_indices, sigmoid

_HIDDEN = 32
_ATTENTION = 16


class _LayerParameters(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def init_parameters(n_features: int, log_odds: float, seed: int = 0) -> np.ndarray:
    """Initialize all layers as one flat parameter vector.

    The output weights start at zero, so initial scores depend only on the last element, the bias.
    """
    rng = np.random.default_rng(seed)
    *hidden_shapes, output_shape, _ = _layer_shapes(n_features)
    hidden_params = [
        rng.normal(0, shape[0] ** -0.5, shape).ravel() for shape in hidden_shapes
    ]
    return np.concatenate([*hidden_params, np.zeros(output_shape), [log_odds]])


class AttentionPass:
    """Forward pass over non-empty bags, giving per-instance ``weights`` and per-bag ``scores``."""

    def __init__(
        self, parameters: np.ndarray, instances: np.ndarray, bounds: np.ndarray
    ) -> None:
        shapes = _layer_shapes(instances.shape[1])
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        self._layers = layers = _LayerParameters(*map(np.reshape, parts, shapes))
        self._instances = instances
        self._bag = offsets_to_row_indices(bounds)
        starts = bounds[:-1]

        self._encoded = np.tanh(instances @ layers.encoder + layers.encoder_bias)
        self._content = np.tanh(self._encoded @ layers.content)
        self._gate = sigmoid(self._encoded @ layers.gate)
        attn_logits = (self._content * self._gate) @ layers.attention
        exp_logits = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[self._bag]
        )
        self.weights = exp_logits / np.add.reduceat(exp_logits, starts)[self._bag]
        self._pooled = np.add.reduceat(self.weights[:, None] * self._encoded, starts)
        self.scores = sigmoid(self._pooled @ layers.output + layers.output_bias)

    def gradient(self, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss, in the parameter vector's layout."""
        layers = self._layers
        bag_ids = self._bag
        encoded = self._encoded
        error = (self.scores - labels) / len(labels)
        weighted_error = error[bag_ids] * self.weights
        grad_attn_logits = weighted_error * (
            (encoded - self._pooled[bag_ids]) @ layers.output
        )
        grad_product = np.outer(grad_attn_logits, layers.attention)
        grad_content = grad_product * self._gate * (1 - self._content**2)
        grad_gate = grad_product * self._content * self._gate * (1 - self._gate)
        grad_encoded = np.outer(weighted_error, layers.output)
        grad_encoded += grad_content @ layers.content.T + grad_gate @ layers.gate.T
        grad_preactivation = grad_encoded * (1 - encoded**2)
        gradients = _LayerParameters(
            encoder=self._instances.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=grad_attn_logits @ (self._content * self._gate),
            output=error @ self._pooled,
            output_bias=error.sum(keepdims=True),
        )
        return np.concatenate([part.ravel() for part in gradients])


def _layer_shapes(n_features: int) -> list[tuple[int, ...]]:
    attn_shape = (_HIDDEN, _ATTENTION)
    return [
        (n_features, _HIDDEN),
        (_HIDDEN,),
        attn_shape,
        attn_shape,
        (_ATTENTION,),
        (_HIDDEN,),
        (1,),
    ]
