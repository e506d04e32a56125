"""Non-negative elastic-net logistic regression for a labelled sample with high-dimensional sparse features.

A feature can only raise a text's score, so harmless words cannot offset an insult. Few weights are non-zero: the
solver keeps a working set of features and adds those whose gradient exceeds the penalty until none remain.

This penalty gives zero weight to an insult that only co-occurs with others in the sample. Each example is therefore
augmented with a copy under random feature dropout (Wager, Wang and Liang, 2013), so each feature counts on its own.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# L1 penalties to try, strongest first, in units of one example's gradient.
PENALTIES = (8.0, 4.0, 2.0, 1.0, 0.5, 0.25)
NUM_FOLDS = 3
DROPOUT = 0.5
# A candidate feature needs this much support among positive examples and this much lift over negative ones.
MIN_POSITIVES = 3
MIN_LIFT = 4
# With so many features, some pass those checks by chance. A candidate must also reach this log-likelihood ratio
# or, in a tiny sample, explain this fraction of the total label entropy.
MIN_EVIDENCE = 9.0
MIN_EXPLAINED_SHARE = 0.1

_RIDGE_PENALTY = 0.01
_FEATURES_ADDED_PER_STEP = 16
_TOLERANCE = 1e-3


class Examples(NamedTuple):
    """Labelled examples in COO format: example ``row[i]`` has ``value[i]`` in ``column[i]``, one of ``width`` features."""

    labels: np.ndarray
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    width: int

    def subset(self, row_mask: np.ndarray) -> "Examples":
        entry_mask = row_mask[self.row]
        row = (np.cumsum(row_mask) - 1)[self.row[entry_mask]]
        return Examples(
            self.labels[row_mask],
            row,
            self.column[entry_mask],
            self.value[entry_mask],
            self.width,
        )

    def with_dropout(self) -> "Examples":
        """Return the examples followed by a copy of each with random feature dropout applied."""
        keep_mask = np.random.default_rng(0).random(len(self.row)) >= DROPOUT
        copies = (
            self.labels,
            self.row[keep_mask] + len(self.labels),
            self.column[keep_mask],
            self.value[keep_mask],
        )
        return Examples(*map(np.append, self, copies), self.width)

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.row, self.value * weights[self.column], len(self.labels)
        )


def is_candidate_feature(
    pos_counts: np.ndarray, neg_counts: np.ndarray, n_positives: int, n_negatives: int
) -> np.ndarray:
    """Return a mask of candidate features from their per-class example counts. None qualify if a class is empty."""
    label_entropy = _total_entropy(n_positives, n_negatives)
    absent_counts = n_positives - pos_counts, n_negatives - neg_counts
    conditional_entropy = _total_entropy(pos_counts, neg_counts) + _total_entropy(
        *absent_counts
    )
    has_support_and_lift = (pos_counts >= MIN_POSITIVES) & (
        pos_counts * n_negatives > MIN_LIFT * neg_counts * n_positives
    )
    return has_support_and_lift & (
        label_entropy - conditional_entropy
        >= min(MIN_EVIDENCE, MIN_EXPLAINED_SHARE * label_entropy)
    )


def _total_entropy(*counts: np.ndarray | int) -> np.ndarray:
    return -sum(
        count * np.log(np.maximum(count, 1) / np.maximum(sum(counts), 1))
        for count in counts
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logit(examples: Examples) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights using the penalty with the lowest cross-validated log loss."""
    folds = np.arange(len(examples.labels)) % NUM_FOLDS
    losses = np.zeros(len(PENALTIES))
    for fold in range(NUM_FOLDS):
        holdout = examples.subset(folds == fold)
        for step, (intercept, weights) in enumerate(
            _regularization_path(examples.subset(folds != fold))
        ):
            losses[step] += _log_loss(
                intercept + holdout.evidence(weights), holdout.labels
            )
    return next(
        fit
        for step, fit in enumerate(_regularization_path(examples))
        if step == losses.argmin()
    )


def _regularization_path(examples: Examples) -> Iterator[tuple[float, np.ndarray]]:
    """Yield the intercept and weights for each penalty, warm-starting from the previous fit."""
    labels, row, column, _, n_features = examples
    counts = (
        np.bincount(column[labels[row] == label], minlength=n_features)
        for label in (True, False)
    )
    candidates = is_candidate_feature(*counts, labels.sum(), (~labels).sum())
    labels, row, column, value, _ = examples = examples.with_dropout()
    intercept = float(np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
    weights = np.zeros(n_features)
    for penalty in PENALTIES:
        untried = candidates & (weights == 0)
        new_features = np.zeros(0, int)
        while True:
            working_set = np.union1d(np.flatnonzero(weights), new_features)
            intercept, weights[working_set] = _fit_projected_newton(
                examples,
                working_set,
                np.append(intercept, weights[working_set]),
                penalty,
            )
            residuals = labels - sigmoid(intercept + examples.evidence(weights))
            neg_gradient = (
                np.bincount(column, value * residuals[row], n_features) * untried
            )
            new_features = np.flatnonzero(neg_gradient > penalty)
            new_features = new_features[
                np.argsort(-neg_gradient[new_features], kind="stable")[
                    : max(_FEATURES_ADDED_PER_STEP, len(working_set) // 2)
                ]
            ]
            untried[new_features] = False
            if not len(new_features):
                break
        yield intercept, weights.copy()


def _fit_projected_newton(
    examples: Examples, columns: np.ndarray, initial_coefs: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the intercept and the weights of ``columns`` with projected Newton steps.

    Examples with none of these features are collapsed into two weighted rows, one per class.
    """
    entry_mask = np.isin(examples.column, columns)
    rows, dense_row = np.unique(examples.row[entry_mask], return_inverse=True)
    design = np.zeros((len(rows) + 2, len(initial_coefs)))
    (
        design[:, 0],
        design[dense_row, 1 + np.searchsorted(columns, examples.column[entry_mask])],
    ) = (1, examples.value[entry_mask])
    labels = np.append(examples.labels[rows], [False, True])
    sample_weights = np.append(
        np.ones(len(rows)), np.bincount(np.delete(examples.labels, rows), minlength=2)
    )
    is_weight = np.arange(len(initial_coefs)) > 0

    def objective(coefs: np.ndarray) -> float:
        return (
            _log_loss(design @ coefs, labels, sample_weights)
            + penalty * coefs[1:].sum()
            + _RIDGE_PENALTY / 2 * coefs @ coefs
        )

    coefs = initial_coefs
    while True:
        probs = sigmoid(design @ coefs)
        gradient = (
            design.T @ (sample_weights * (probs - labels))
            + penalty * is_weight
            + _RIDGE_PENALTY * coefs
        )
        is_free = ~is_weight | (coefs > _TOLERANCE) | (gradient < 0)
        hessian = (
            design[:, is_free].T * (sample_weights * probs * (1 - probs))
        ) @ design[:, is_free]
        step = coefs.copy()
        step[is_free] = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(is_free.sum()), gradient[is_free]
        )
        target_objective, lower_bounds = objective(coefs) - _TOLERANCE, np.where(
            is_weight, 0, -np.inf
        )
        trials = (
            np.maximum(coefs - step / 2**halvings, lower_bounds)
            for halvings in range(16)
        )
        if (
            next_coefs := next(
                (trial for trial in trials if objective(trial) < target_objective), None
            )
        ) is None:
            return float(coefs[0]), coefs[1:]
        coefs = next_coefs


def _log_loss(
    log_odds: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray | int = 1
) -> float:
    return float(
        (sample_weights * (np.logaddexp(0, log_odds) - labels * log_odds)).sum()
    )
