"""Unpenalised logistic regression with significance tests, for selecting among many small models.

Each Newton step is one distributed pass that sums the gradient and the information matrix. Unlike MLlib's
``GeneralizedLinearRegression``, this solver supports warm starts, backtracks when a step overshoots, and
tolerates collinear features. Stepwise selection needs all three.
"""

import math
import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ledgerloom.functions.syntax import sql_literal, quoted
from ledgerloom.operators.blocks import BlockFunction, ConvergenceWarning, cached_blocks

INTERCEPT = "intercept"
MAX_STEPS = 30
# A fit converges when a step is shorter than this many standard errors. The coefficient error is then about the
# square of the tolerance, so a fit whose standard errors are not needed can use a looser one.
TOLERANCE = 1e-7
COEFFICIENT_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Likelihood:
    """The log-likelihood and its derivatives at one ``point``, over all terms whether or not a model uses them."""

    point: np.ndarray
    value: float
    gradient: np.ndarray
    information: np.ndarray

    def peak(self, active_indices: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the coefficients after a Newton step with inactive terms at 0, and the active terms' variances."""
        covariance = np.linalg.pinv(
            self.information[np.ix_(active_indices, active_indices)], hermitian=True
        )
        coef = np.zeros_like(self.point)
        coef[active_indices] = self.point[active_indices]
        coef[active_indices] += (
            covariance
            @ (self.gradient + self.information @ (self.point - coef))[active_indices]
        )
        return coef, covariance.diagonal()


@dataclass(frozen=True)
class LogitFit:
    """Maximum-likelihood coefficients and their standard errors, by term."""

    coef: Mapping[str, float]
    std_error: Mapping[str, float | None]
    likelihood: Likelihood
    converged: bool = True

    @property
    def features(self) -> list[str]:
        return [term for term in self.coef if term != INTERCEPT]

    def log_odds(self) -> str:
        """Build a SQL expression for the predicted log-odds from columns named after the features."""
        return " + ".join(
            f"{sql_literal(c)} * {1 if term == INTERCEPT else quoted(term)}"
            for term, c in self.coef.items()
        )

    def p_value(self, term: str) -> float:
        """Return the two-sided Wald test p-value, or 1 if the term's standard error cannot be estimated."""
        std_error = self.std_error[term]
        return (
            math.erfc(abs(self.coef[term]) / std_error / math.sqrt(2))
            if std_error
            else 1.0
        )


@dataclass(frozen=True)
class LogitData:
    """Training rows of ``n_good``, ``n_bad`` and the ``terms``, accessed through a function that sums over blocks."""

    total: Callable[[BlockFunction], np.ndarray | None]
    terms: Sequence[str]

    def fit(
        self,
        features: Sequence[str],
        near: LogitFit | None = None,
        tolerance: float = TOLERANCE,
        max_steps: int = MAX_STEPS,
    ) -> LogitFit:
        """Fit the probability of a bad outcome on ``features``, with an intercept if it is among the terms.

        ``near`` warm-starts the fit from a similar model, reusing its last pass for the first step. A fit that has
        not converged after ``max_steps`` passes gets ``converged=False`` and emits a warning.
        """
        if max_steps < 2:
            raise ValueError("A fit needs at least two steps: a poor start takes one")
        terms = [term for term in (INTERCEPT, *features) if term in self.terms]
        active_indices = [self.terms.index(term) for term in terms]
        coef = (
            near.likelihood.peak(active_indices)[0]
            if near
            else np.zeros(len(self.terms))
        )
        best, converged = None, False
        for _ in range(max_steps):
            current, baseline = self._measure(coef)
            if current.value < (1 + 1e-10) * (best.value if best else baseline):
                coef = (coef + best.point) / 2 if best else np.zeros_like(coef)
                continue
            best, (coef, variances) = current, current.peak(active_indices)
            if converged := bool(
                (coef - current.point) @ current.gradient < tolerance**2
            ):
                break
        if not converged:
            warnings.warn(
                f"The logistic fit on {terms} did not settle in {max_steps} steps",
                ConvergenceWarning,
            )
        std_errors = (
            math.sqrt(variance) if variance > 0 else None for variance in variances
        )
        return LogitFit(
            dict(zip(terms, coef[active_indices].tolist())),
            dict(zip(terms, std_errors)),
            best,
            converged,
        )

    def _measure(self, coef: np.ndarray) -> tuple[Likelihood, float]:
        """Evaluate the log-likelihood at ``coef`` and at zero (the baseline for any starting point) in one pass."""

        def evaluate_block(block: np.ndarray) -> np.ndarray:
            n_bad = block[:, 1]
            n_total = block[:, 0] + block[:, 1]
            design = block[:, 2:]
            log_odds = design @ coef
            log_normaliser = np.logaddexp(0, log_odds)
            p_bad = np.exp(log_odds - log_normaliser)
            p_good = np.exp(-log_normaliser)
            gradient = design.T @ (n_bad - n_total * p_bad)
            information = (design.T * (n_total * p_bad * p_good)) @ design
            return np.r_[
                n_total.sum(),
                n_bad @ log_odds - n_total @ log_normaliser,
                gradient,
                information.ravel(),
            ]

        n_terms = len(coef)
        sums = self.total(evaluate_block)
        sums = np.zeros(2 + n_terms + n_terms**2) if sums is None else sums
        (n_obs, log_likelihood), gradient, information = np.split(
            sums, [2, 2 + n_terms]
        )
        return Likelihood(
            coef, log_likelihood, gradient, information.reshape(n_terms, n_terms)
        ), -n_obs * math.log(2)


@contextmanager
def logit_data(patterns: DataFrame, features: Sequence[str]) -> Iterator[LogitData]:
    """Cache ``features`` and the counts ``n_good`` and ``n_bad`` for fitting models inside the ``with`` block."""
    training_rows = patterns.selectExpr(
        "n_good", "n_bad", "1 AS _constant", *map(quoted, features)
    )
    with cached_blocks(training_rows) as blocks:
        yield LogitData(blocks.sum, [INTERCEPT, *features])


def fit_univariate_coefficient(bins: Iterable[tuple[int, int, float]]) -> float:
    """Fit the coefficient of one binned feature, without an intercept, from per-bin (n_good, n_bad, value) tuples."""
    block = np.array(list(bins), float)
    return (
        LogitData(lambda block_fn: block_fn(block), ["value"])
        .fit(["value"])
        .coef["value"]
    )
