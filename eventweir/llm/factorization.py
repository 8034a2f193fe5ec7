"""A second-order factorization machine with logistic loss (Rendle, "Factorization machines", 2010)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from eventweir.llm.rules import sigmoid

BATCH_ROWS = 256

_LEARNING_RATES = (0.1, 0.2, 0.03)
_MOMENTUM, _SMOOTHING = 0.9, 0.99


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. The coordinate pairs in ``rows`` and ``columns`` must be unique."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transpose(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __pow__(self, exponent: int) -> SparseMatrix:
        return SparseMatrix(self.rows, self.columns, self.values**exponent, self.shape)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 1:
            return np.bincount(
                self.rows, self.values * dense.take(self.columns), self.shape[0]
            )
        return (
            np.array([self @ column for column in dense.T])
            .reshape(dense.shape[1], self.shape[0])
            .T
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as ``bias`` plus linear ``weights`` plus pairwise interactions (dot products of ``factors``)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, features: SparseMatrix | np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row. Pairwise interactions take time linear in the features."""
        interactions = ((features @ self.factors) ** 2).sum(axis=1) - features**2 @ (
            self.factors**2
        ).sum(axis=1)
        return sigmoid(self.bias + features @ self.weights + interactions / 2)

    def gradients(
        self, features: SparseMatrix, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        errors = (self.probability(features) - labels) / len(labels)
        features_t = features.transpose()
        all_pairs_grad = features_t @ (errors[:, None] * (features @ self.factors))
        return (
            errors.sum(),
            features_t @ errors,
            all_pairs_grad - (features_t**2 @ errors)[:, None] * self.factors,
        )


def fit_factorization_machine(
    get_batch_features: Callable[[np.ndarray], SparseMatrix],
    labels: np.ndarray,
    weight_penalties: np.ndarray,
    factor_penalty: float,
    rank: int,
    steps: int,
) -> FactorizationMachine:
    """Fit the model with mini-batch Adam. ``get_batch_features`` builds a feature matrix from example indices.

    The penalties are L2 regularization strengths, relative to the summed loss. If either class is missing, the
    model predicts the constant probability ``(positives + 1) / (examples + 2)``.
    """
    n_examples = len(labels)
    n_features = len(weight_penalties)
    rng = np.random.default_rng(0)
    labels = labels.astype(np.float32)
    prior = np.log((labels.sum(keepdims=True) + 1) / (n_examples - labels.sum() + 1))
    model = FactorizationMachine(
        prior,
        np.zeros(n_features, np.float32),
        np.zeros((rank, n_features), np.float32).T,
    )
    if labels.sum() in (0, n_examples):
        return model

    model.factors[:] = rng.normal(0, 0.05, model.factors.shape)
    parameters = (model.bias, model.weights, model.factors)
    penalties = (0, weight_penalties, factor_penalty)
    moments = [[np.zeros_like(param), np.zeros_like(param)] for param in parameters]
    for step in range(1, steps + 1):
        batch = rng.choice(n_examples, min(n_examples, BATCH_ROWS), replace=False)
        gradients = model.gradients(get_batch_features(batch), labels[batch])
        lr_scale = (
            (1 - step / (steps + 1))
            * (1 - _SMOOTHING**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for param, gradient, penalty, lr, moment in zip(
            parameters, gradients, penalties, _LEARNING_RATES, moments
        ):
            gradient = gradient.astype(param.dtype) + penalty / n_examples * param
            moment[0] += (1 - _MOMENTUM) * (gradient - moment[0])
            moment[1] += (1 - _SMOOTHING) * (gradient**2 - moment[1])
            param -= lr * lr_scale * moment[0] / (np.sqrt(moment[1]) + 1e-7)
    return model
