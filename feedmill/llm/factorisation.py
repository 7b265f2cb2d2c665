"""A second-order factorisation machine for binary classification (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from feedmill.llm.arrays import (
    sizes_to_offsets,
    get_parent_indices,
    reduce_lists,
    ranges,
)

TRAINING_STEPS = 600
BATCH_SIZE = 48
LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-4
FACTOR_INIT_SCALE = 0.01
MOMENTUM = 0.9
SCALE_MOMENTUM = 0.99
SCALE_FLOOR = 3e-3


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row r's ``features`` and ``values`` are at ``bounds[r]:bounds[r + 1]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            sizes_to_offsets(sizes),
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """Models the log odds of a row x as ``bias + sum(w_i x_i)`` plus ``<v_i, v_j> x_i x_j`` for every feature pair."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        seed: int = 0,
    ) -> FactorisationMachine:
        """Minimise log loss with Adam. If either class is missing, the model predicts the smoothed positive rate."""
        bias = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        model = cls(
            bias,
            np.zeros(n_features, np.float32),
            np.zeros((n_features, rank), np.float32),
        )
        if len(np.unique(labels)) < 2:
            return model

        rng = np.random.default_rng(seed)
        model.factors[:] = rng.normal(0, FACTOR_INIT_SCALE, model.factors.shape)
        params = model.bias, model.weights, model.factors
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(TRAINING_STEPS):
            batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
            gradients = model.gradients(rows.take(batch_indices), labels[batch_indices])
            for param, gradient, exp_avg, exp_avg_sq in zip(
                params, gradients, first_moments, second_moments
            ):
                gradient = gradient + WEIGHT_DECAY * param
                exp_avg += (1 - MOMENTUM) * (gradient - exp_avg)
                exp_avg_sq += (1 - SCALE_MOMENTUM) * (gradient**2 - exp_avg_sq)
                param -= (
                    LEARNING_RATE
                    * (1 - step / TRAINING_STEPS)
                    * exp_avg
                    / (np.sqrt(exp_avg_sq) + SCALE_FLOOR)
                )
        return model

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Compute log odds in linear time: the pairwise terms total (square of the sum - sum of the squares) / 2."""
        scaled = self.factors[rows.features] * rows.values[:, None]
        unary_terms = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->i", scaled, scaled) / 2
        )
        factor_sums = reduce_lists(np.add, scaled, rows.bounds)
        return (
            self.bias
            + reduce_lists(np.add, unary_terms, rows.bounds)
            + (factor_sums**2).sum(axis=1) / 2
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return (1 + np.tanh(self.log_odds(rows) / 2)) / 2

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        errors = (self.probabilities(rows) - labels) / len(labels)
        row_idx = get_parent_indices(rows.bounds)
        scaled = self.factors[rows.features] * rows.values[:, None]
        cross_sums = reduce_lists(np.add, scaled, rows.bounds)[row_idx] - scaled
        grads = errors[row_idx] * rows.values

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, terms, len(self.weights))

        factor_grads = np.stack(
            [sum_by_feature(grads * cross_sum) for cross_sum in cross_sums.T], axis=1
        )
        return errors.sum(keepdims=True), sum_by_feature(grads), factor_grads
