"""FTRL-proximal logistic regression on sparse features (McMahan et al., KDD 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from coverbook.llm.arrays import sigmoid

Example = tuple[np.ndarray, np.ndarray]
"""A sparse example: distinct feature indices and their values."""


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with a per-coordinate learning rate of ``alpha / (beta + sqrt(sum of squared gradients))``.

    A weight stays exactly zero until its accumulated gradient exceeds ``l1`` in magnitude. Each update drops a
    ``dropout`` fraction of the example's features, so that co-occurring features each become predictive on their own.
    """

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01
    dropout: float = 0.15
    epochs: int = 8

    def fit(
        self,
        examples: Sequence[Example],
        labels: Sequence[int],
        n_features: int,
        seed: int,
    ) -> np.ndarray:
        """Fit the model and return ``n_features`` weights followed by the intercept."""
        z_sums = np.zeros(n_features + 1)
        sq_grad_sums = np.zeros(n_features + 1)
        rng = np.random.default_rng(seed)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                feature_ids, values = examples[index]
                keep_mask = rng.random(len(feature_ids)) >= self.dropout
                active_ids = np.append(feature_ids[keep_mask], n_features)
                x = np.append(values[keep_mask], 1.0)
                z = z_sums[active_ids]
                n = sq_grad_sums[active_ids]
                weights = self._weights(z, n)
                gradient = (sigmoid(np.sum(weights * x)) - labels[index]) * x
                sq_grad_sums[active_ids] = updated_n = n + gradient**2
                z_sums[active_ids] = (
                    z
                    + gradient
                    - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
                )
        return self._weights(z_sums, sq_grad_sums)

    def _weights(self, z_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = z_sums - np.clip(z_sums, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )
