"""A feed-forward neural network with ReLU hidden layers and a single sigmoid output unit."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Layer(NamedTuple):
    """A dense layer. `weights` has shape (n_units, n_inputs)."""

    weights: np.ndarray
    biases: np.ndarray


class Network(NamedTuple):
    layers: tuple[Layer, ...]

    def logit(self, inputs: np.ndarray) -> np.ndarray:
        """Return the positive-class log-odds for each row of scaled features, without dropout."""
        *hidden, output = self.layers
        for weights, biases in hidden:
            inputs = np.maximum(inputs @ weights.T + biases, 0.0)
        return inputs @ output.weights[0] + output.biases[0]

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return logistic(self.logit(inputs))

    def parameters(self) -> list[dict]:
        """Return one record per parameter, with 1-based layer, unit and input indices. Input 0 is the bias."""
        return [
            {
                "layer": layer_no,
                "unit": unit + 1,
                "input_no": input_no,
                "weight": float(weight),
            }
            for layer_no, layer in enumerate(self.layers, start=1)
            for (unit, input_no), weight in np.ndenumerate(
                np.column_stack([layer.biases, layer.weights])
            )
        ]


def logistic(logits: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-logit)) without overflow for large positive or negative logits."""
    return np.exp(np.minimum(logits, 0.0)) / (1 + np.exp(-np.abs(logits)))


def cross_entropy(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return (
        np.maximum(logits, 0.0) + np.log1p(np.exp(-np.abs(logits))) - targets * logits
    )
