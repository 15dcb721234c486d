"""A factorization machine (Rendle, 2010) for binary classification over sparse features.

Each feature has a linear weight and a latent vector. Every pair of co-occurring features adds the dot product of
their latent vectors to the log odds, which lets the model capture positive and negative interactions between terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gaugeline.llm.batches import ragged_ranges
from gaugeline.llm.fitting import Adam


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def dense(self, row_indices: np.ndarray, num_columns: int) -> np.ndarray:
        starts = np.searchsorted(self.rows, row_indices.astype(self.rows.dtype))
        lengths = (
            np.searchsorted(
                self.rows, row_indices.astype(self.rows.dtype), side="right"
            )
            - starts
        )
        entry_indices = ragged_ranges(starts, lengths)
        matrix = np.zeros((len(row_indices), num_columns), np.float32)
        matrix[
            np.repeat(np.arange(len(row_indices)), lengths), self.columns[entry_indices]
        ] = self.values[entry_indices]
        return matrix

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, entry_values, self.count).astype(float)


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. Training runs ``steps`` batches of ``batch_rows``, so its time is independent of the data.

    Attributes:
        rank: The dimension of the latent vectors. Zero reduces the model to logistic regression.
        weight_penalty: The L2 regularization strength for the weights, relative to one example's loss.
        factor_penalty: The L2 strength for the latent vectors. It is high because even a few examples contain
            many feature pairs to overfit on.
    """

    rank: int = 8
    steps: int = 600
    batch_rows: int = 512
    rate: float = 0.1
    weight_penalty: float = 3.0
    factor_penalty: float = 40.0
    seed: int = 0


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _feature_scales(
    features: SparseRows, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute each feature's scale from its absolute naive Bayes log-count ratio (Wang and Manning, 2012).

    Scaling weakens regularization on rare but predictive features, while common noisy ones stay penalized.
    """
    prior = (labels.sum() + 1) / (len(labels) + 2)
    positive_counts = np.bincount(
        features.columns[labels[features.rows] == 1], minlength=num_features
    )
    negative_counts = (
        np.bincount(features.columns, minlength=num_features) - positive_counts
    )
    log_ratio = np.log(
        (positive_counts + prior) / (negative_counts + 1 - prior) * (1 - prior) / prior
    )
    return (0.5 + np.abs(log_ratio)).astype(np.float32)


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return each row's probability of class 1.

        Pairwise interactions are computed in linear time from the square of the sum minus the sum of squares.
        """
        log_odds = self.bias + features.row_sums(
            self.weights[features.columns] * features.values
        )
        for factor in self.factors.T:
            scaled = factor[features.columns] * features.values
            log_odds += (
                features.row_sums(scaled) ** 2 - features.row_sums(scaled**2)
            ) / 2
        return _logistic(log_odds)

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        labels: np.ndarray,
        num_features: int,
        settings: TrainingSettings,
    ) -> FactorizationMachine:
        """Minimize log loss on 0/1 ``labels``. ``features`` needs ``num_features`` columns and at least one row."""
        rng = np.random.default_rng(settings.seed)
        bias = np.zeros(1, np.float32)
        weights = np.zeros(num_features, np.float32)
        factors = rng.normal(0, 0.01, (num_features, settings.rank)).astype(np.float32)
        optimizer = Adam([bias, weights, factors])
        scales = _feature_scales(features, labels, num_features)
        for step in range(settings.steps):
            row_indices = rng.choice(
                features.count, min(settings.batch_rows, features.count), replace=False
            )
            batch = features.dense(row_indices, num_features) * scales
            squares, sums = batch * batch, batch @ factors
            interactions = (
                (sums * sums).sum(axis=1) - squares @ (factors * factors).sum(axis=1)
            ) / 2
            errors = (
                _logistic(bias + batch @ weights + interactions) - labels[row_indices]
            ).astype(np.float32) / len(row_indices)
            weight_grad = errors @ batch + weights * (
                settings.weight_penalty / features.count
            )
            factor_grad = (
                batch.T @ (errors[:, None] * sums)
                - (errors @ squares)[:, None] * factors
            )
            factor_grad += factors * (settings.factor_penalty / features.count)
            optimizer.step(
                [errors.sum(), weight_grad, factor_grad],
                settings.rate * (1 - step / settings.steps),
            )
        return cls(bias, weights * scales, factors * scales[:, None])
