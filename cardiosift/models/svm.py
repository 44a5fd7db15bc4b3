"""A support vector machine represented as a weighted sum of kernel values."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cardiosift.functions.sql import double


class Kernel(NamedTuple):
    """An SVM kernel: 'linear' is the dot product; 'rbf' is exp(-gamma * squared distance)."""

    name: str
    gamma: float = 0.0

    def between(self, inputs: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix, with shape (n_inputs, n_vectors)."""
        if self.name == "linear":
            return inputs @ vectors.T
        # Augment both matrices with their squared norms so a single matrix product gives the exponents.
        left = np.column_stack(
            [inputs, np.square(inputs).sum(axis=1), np.ones(len(inputs))]
        )
        right = np.column_stack(
            [-2 * vectors, np.ones(len(vectors)), np.square(vectors).sum(axis=1)]
        )
        exponents = left @ (-self.gamma * right).T
        return np.exp(exponents, out=exponents)


class Svm(NamedTuple):
    kernel: Kernel
    vectors: np.ndarray
    coefs: np.ndarray
    intercept: float

    def margin(self, inputs: np.ndarray) -> np.ndarray:
        """Evaluate the decision function for each row of scaled features. Positive values favor class 1."""
        if self.kernel.name == "linear":
            return inputs @ (self.coefs @ self.vectors) + self.intercept
        return self.kernel.between(inputs, self.vectors) @ self.coefs + self.intercept


class Sigmoid(NamedTuple):
    """Platt scaling, which maps a margin to a probability: 1 / (1 + exp(a * margin + b))."""

    a: float
    b: float

    def probability(self, margin: str) -> str:
        """Return a SQL expression for the positive-class probability."""
        return f"(1 / (1 + exp({double(self.a)} * {margin} + {double(self.b)})))"
