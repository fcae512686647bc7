"""A factorisation machine for binary classification (Rendle, "Factorization Machines", 2010).

Each pairwise feature interaction is the dot product of two low-rank factor vectors. The sum over
all pairs is half the square of the summed vectors minus half the sum of their squares, so the cost
per row is linear rather than quadratic in its number of features.
"""

from dataclasses import dataclass

import numpy as np

from vanehouse.llm.arrays import Packed, sigmoid

_BATCH_ROWS = 64
_LEARNING_RATE = 0.5
_DECAY = 0.01
_MAX_STEP_SIZE = 1.0


@dataclass
class FactorisationMachine:
    """A binary classifier over sparse rows, given as feature indices and feature values."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Packed,
        values: Packed,
        labels: np.ndarray,
        dim: int,
        rank: int,
        steps: int,
    ) -> "FactorisationMachine":
        """Minimise log loss with mini-batch SGD. With no training rows, the model predicts 0.5."""
        model = cls(0.0, np.zeros(dim), np.zeros((dim, rank)))
        if not len(labels):
            return model
        rng = np.random.default_rng(0)
        model.factors = rng.normal(0, 0.01, (dim, rank))
        for lr in np.linspace(_LEARNING_RATE, 0, steps, endpoint=False):
            batch = rng.choice(
                len(labels), min(len(labels), _BATCH_ROWS), replace=False
            )
            model._descend(
                features.take(batch), values.take(batch).values, labels[batch], lr
            )
        return model

    def chances(self, features: Packed, values: np.ndarray) -> np.ndarray:
        """Return the predicted probability of class 1 for each row."""
        return self._forward(features, values)[0]

    def _forward(self, features: Packed, values: np.ndarray) -> tuple[np.ndarray, ...]:
        vectors = self.factors[features.values] * values[:, None]
        row_sums = features.sums(vectors)
        feature_terms = self.weights[features.values] * values - 0.5 * np.vecdot(
            vectors, vectors
        )
        logits = (
            self.bias
            + features.sums(feature_terms)
            + 0.5 * np.vecdot(row_sums, row_sums)
        )
        return sigmoid(logits), vectors, row_sums

    def _descend(
        self, features: Packed, values: np.ndarray, labels: np.ndarray, lr: float
    ) -> None:
        probs, vectors, row_sums = self._forward(features, values)
        row_ids = features.owners()
        indices = features.values
        rank = self.factors.shape[1]
        errors = probs - labels
        # Damp the gradient of rows with a large summed vector so the factors don't diverge.
        damping = 1 / np.maximum(np.linalg.norm(row_sums, axis=1) / _MAX_STEP_SIZE, 1)
        weight_grads = errors[row_ids] * values
        factor_grads = (weight_grads * damping[row_ids])[:, None] * (
            row_sums[row_ids] - vectors
        )
        factor_grads += _DECAY * self.factors[indices]

        lr /= len(labels)
        self.bias -= lr * errors.sum()
        np.subtract.at(
            self.weights,
            indices,
            lr * (weight_grads + _DECAY / 10 * self.weights[indices]),
        )
        flat_indices = indices[:, None] * rank + np.arange(rank)
        np.subtract.at(
            self.factors.reshape(-1), flat_indices.ravel(), lr * factor_grads.ravel()
        )
