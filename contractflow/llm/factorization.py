"""A factorization machine for binary classification (Rendle, "Factorization Machines", 2010).

Each pairwise feature interaction is weighted by the dot product of the two features' latent factors. The sum over all
pairs equals half the difference between the squared sum and the sum of squares, so the cost per row is linear rather
than quadratic in its number of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """Sparse feature ``indices`` and ``values`` in row-major order. ``sizes`` is each row's entry count, never 0."""

    indices: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def sums(self, terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, self.starts, dtype=np.float64)

    def take(self, row_indices: np.ndarray) -> SparseRows:
        sizes = self.sizes[row_indices]
        positions = np.arange(sizes.sum()) + np.repeat(
            self.starts[row_indices] - (np.cumsum(sizes) - sizes), sizes
        )
        return SparseRows(self.indices[positions], self.values[positions], sizes)


@dataclass(frozen=True)
class TrainingConfig:
    rank: int = 8
    steps: int = 300
    batch_size: int = 128
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Row 0 of ``parameters`` holds the linear weights, and the remaining rows hold the latent factors."""

    parameters: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        return self._forward(features)[0]

    def gradient(self, features: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss."""
        probabilities, factor_sums = self._forward(features)
        weighted_errors = (
            np.repeat((probabilities - labels) / len(labels), features.sizes)
            * features.values
        )

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(features.indices, terms, self.parameters.shape[1])

        interaction_terms = np.array(
            [
                sum_by_feature(weighted_errors * np.repeat(sums, features.sizes))
                for sums in factor_sums
            ]
        )
        return np.vstack(
            [
                sum_by_feature(weighted_errors),
                interaction_terms
                - self.parameters[1:]
                * sum_by_feature(weighted_errors * features.values),
            ]
        )

    def _forward(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        sums = np.array(
            [
                features.sums(weights.take(features.indices) * features.values)
                for weights in self.parameters
            ]
        )
        sum_of_squares = features.sums(
            np.square(self.parameters[1:]).sum(axis=0).take(features.indices)
            * np.square(features.values)
        )
        logits = sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2
        return (1 + np.tanh(logits / 2)) / 2, sums[1:]

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        labels: np.ndarray,
        l2_penalties: np.ndarray,
        config: TrainingConfig,
    ) -> FactorizationMachine:
        """Minimize the logistic loss with Adam and per-feature L2 penalties. With no labels, all scores are 0.5.

        There is no separate bias term, so include a constant feature in every row.
        """
        model = cls(np.zeros((config.rank + 1, len(l2_penalties))))
        if not len(labels):
            return model
        rng = np.random.default_rng(config.seed)
        parameters = model.parameters
        parameters[1:] = rng.normal(0, 0.01, parameters[1:].shape)
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for step in range(1, config.steps + 1):
            batch_indices = rng.choice(
                len(labels), min(config.batch_size, len(labels)), replace=False
            )
            gradient = (
                model.gradient(features.take(batch_indices), labels[batch_indices])
                + l2_penalties * parameters
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (np.square(gradient) - second_moment)
            lr = config.learning_rate * (1 - (step - 1) / config.steps)
            parameters -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
        return model
