"""Sparse rule ensembles (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of comparisons. Logistic
regression with a lasso penalty then selects a few of them, and these are compiled into one Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_SPLIT_CANDIDATES = 127
_MIN_SAMPLES_LEAF = 3
_SHRINKAGE = 0.15
_FEATURE_FRACTION = 0.6
_NEWTON_STEPS, _SWEEPS, _HALVINGS = 30, 15, 12
_ROWS_PER_BATCH = 4096


class Condition(NamedTuple):
    """``feature > cut`` if ``above``, else ``feature <= cut``."""

    feature: str
    above: bool
    cut: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are the ``intercept`` plus the ``weights`` of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features_col: str) -> Column:
        """Return the probability of label 1 as a native Spark expression over the struct column ``features_col``."""
        terms = (
            f"IF({_rule_to_sql(rule, f'`{features_col}`.')}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.intercept!r}D", *terms]))))

    def describe(self) -> str:
        """Format the intercept followed by one line per rule, in descending order of absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return "\n".join(
            [
                f"{self.intercept:+.2f}",
                *(f"{weight:+.2f} if {_rule_to_sql(rule)}" for rule, weight in ranked),
            ]
        )


def fit_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 3e-4,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. ``penalty`` is the L1 regularisation strength relative to the mean log loss.

    Unless both classes are present, the ensemble has no rules and predicts ``(positives + 1) / (examples + 2)``.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(set(labels.tolist())) < 2:
        return RuleEnsemble(prior, {})
    # Deduplicate rules that match the same examples, keeping the shortest.
    candidates = sorted(
        set(_generate_candidate_rules(features, labels, prior, num_trees, max_depth)),
        key=lambda rule: (-len(rule), rule),
    )
    rules = [
        (),
        *{
            np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
            for rule in candidates
        }.values(),
    ]
    design = np.column_stack(
        [
            np.ones(len(labels), dtype=bool),
            *(_evaluate_rule(rule, features) for rule in rules[1:]),
        ]
    )
    intercept, *weights = _fit_lasso_logistic(design, labels, penalty).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules[1:], weights) if weight}
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _rule_to_sql(rule: Rule, prefix: str = "") -> str:
    return " AND ".join(
        f"{prefix}{feature} {'>' if above else '<='} {threshold!r}D"
        for feature, above, threshold in rule
    )


def _evaluate_rule(rule: Rule, features: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce(
        [(features[feature] > threshold) == above for feature, above, threshold in rule]
    )


def _generate_candidate_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees, each on a random feature subset, and yield the path to every non-root node."""
    bin_edges = {
        name: np.unique(np.quantile(values, np.linspace(0, 1, _NUM_SPLIT_CANDIDATES)))
        for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(bin_edges[name], values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    rng = np.random.default_rng(0)
    for _ in range(num_trees):
        probs = sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        feature_names = rng.permutation(list(features))[
            : round(_FEATURE_FRACTION * len(features)) + 1
        ].tolist()
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            split = len(path) < max_depth and _find_best_split(
                bins, feature_names, rows, residuals[rows], hessians[rows]
            )
            if not split:
                log_odds[rows] += (
                    _SHRINKAGE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            name, is_above = split
            threshold = (
                float(
                    features[name][rows[is_above]].min()
                    + features[name][rows[~is_above]].max()
                )
                / 2
            )
            for above in False, True:
                nodes.append(
                    (
                        (*path, Condition(name, above, threshold)),
                        rows[is_above == above],
                    )
                )
                # Keep the last condition per feature and direction, since it is the tightest.
                yield tuple(
                    sorted(
                        {
                            condition[:2]: condition for condition in nodes[-1][0]
                        }.values()
                    )
                )


def _find_best_split(
    bins: Mapping[str, np.ndarray],
    feature_names: Sequence[str],
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[str, np.ndarray] | None:
    """Return the feature with the highest split gain and a mask of the rows above the split, or None if no gain."""
    best_split = None
    best_gain = residuals.sum() ** 2 / (hessians.sum() + 1) + 1e-9
    for name in feature_names:
        row_bins = bins[name][rows]
        cum_count, cum_residual, cum_hessian = (
            np.bincount(row_bins, weights).cumsum()
            for weights in (None, residuals, hessians)
        )
        gains = cum_residual**2 / (cum_hessian + 1) + (
            cum_residual[-1] - cum_residual
        ) ** 2 / (cum_hessian[-1] - cum_hessian + 1)
        gains[np.minimum(cum_count, len(rows) - cum_count) < _MIN_SAMPLES_LEAF] = 0
        if gains.max() > best_gain:
            best_split = (name, row_bins > gains.argmax())
            best_gain = gains.max()
    return best_split


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights by proximal Newton steps on a boolean design matrix. The intercept (column 0) is not penalised."""
    packed_rows = np.packbits(np.column_stack([design, labels.astype(bool)]), axis=1)
    _, unique_indices, counts = np.unique(
        packed_rows.view(f"V{packed_rows.shape[1]}"),
        return_index=True,
        return_counts=True,
    )
    design, labels, sample_weights = (
        design[unique_indices],
        labels[unique_indices],
        counts / counts.sum(),
    )
    batches = [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, len(design), _ROWS_PER_BATCH)
    ]
    penalties, weights = np.r_[0, np.full(design.shape[1] - 1, penalty)], np.zeros(
        design.shape[1]
    )

    def compute_log_odds(weights: np.ndarray) -> np.ndarray:
        return np.concatenate([design[batch] @ weights for batch in batches])

    def compute_loss(weights: np.ndarray) -> float:
        return sample_weights @ np.logaddexp(
            0, (1 - 2 * labels) * compute_log_odds(weights)
        ) + penalties @ np.abs(weights)

    for _ in range(_NEWTON_STEPS):
        probs, current_loss = sigmoid(compute_log_odds(weights)), compute_loss(weights)
        row_gradients, row_hessians = sample_weights * (
            probs - labels
        ), sample_weights * np.maximum(probs * (1 - probs), 1e-6)
        gradient = sum(row_gradients[batch] @ design[batch] for batch in batches)
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        hessian = sum(
            (design[batch, active].T * row_hessians[batch]) @ design[batch, active]
            for batch in batches
        )
        step = np.zeros_like(weights)
        step[active] = (
            _run_coordinate_descent(
                weights[active], gradient[active], hessian, penalties[active]
            )
            - weights[active]
        )
        trials = (weights + step / 2**halvings for halvings in range(_HALVINGS))
        new_weights = next(
            (trial for trial in trials if compute_loss(trial) < current_loss - 1e-7),
            None,
        )
        if new_weights is None:
            break
        weights = new_weights
    return weights


def _run_coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the penalised quadratic model by coordinate descent with soft thresholding."""
    for _ in range(_SWEEPS):
        for j, row in enumerate(hessian):
            rho = weights[j] * row[j] - gradient[j]
            new_weight = (
                max(rho - penalties[j], 0) + min(rho + penalties[j], 0)
            ) / row[j]
            if new_weight != weights[j]:
                gradient += (new_weight - weights[j]) * row
                weights[j] = new_weight
    return weights
