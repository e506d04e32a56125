"""Correlations and variance inflation factors for many columns, from a single pass that sums their cross-products."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ledgerloom.functions.syntax import quoted
from ledgerloom.operators.blocks import sum_over_blocks

# A column whose variance inflation factor exceeds this is treated as perfectly collinear with the others.
COLLINEARITY_THRESHOLD = 1e10


@dataclass(frozen=True)
class Moments:
    """The row count, the column means, and the ``scatter`` matrix of mean-centred cross-products."""

    columns: Sequence[str]
    count: int
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of ``columns``, which must not contain nulls.

        Values are shifted by an arbitrary reference row. This avoids catastrophic cancellation under a large common
        offset and makes the scatter of a constant column exactly zero.
        """
        n_columns = len(columns)
        values = rows.selectExpr(*map(quoted, columns))
        if not columns or (reference_row := values.first()) is None:
            return cls(
                columns, 0, np.zeros(n_columns), np.zeros((n_columns, n_columns))
            )
        offset = np.array(reference_row, float)

        def compute_cross_products(block: np.ndarray) -> np.ndarray:
            augmented = np.column_stack([np.ones(len(block)), block - offset])
            return augmented.T @ augmented

        products = sum_over_blocks(values, compute_cross_products).reshape(
            n_columns + 1, n_columns + 1
        )
        count, sums = products[0, 0], products[0, 1:]
        return cls(
            columns,
            int(count),
            offset + sums / count,
            products[1:, 1:] - np.outer(sums, sums) / count,
        )

    def correlation(self, column_a: str, column_b: str) -> float | None:
        """Return the Pearson correlation, or None if either column is constant."""
        a = self.columns.index(column_a)
        b = self.columns.index(column_b)
        if self.scatter[a, a] <= 0 or self.scatter[b, b] <= 0:
            return None
        return float(
            np.clip(
                self.scatter[a, b] / np.sqrt(self.scatter[a, a] * self.scatter[b, b]),
                -1,
                1,
            )
        )

    def variance_inflation(
        self, columns: Sequence[str], centred: bool = False
    ) -> dict[str, float | None]:
        """Return each column's variance inflation factor (VIF), or None if it is perfectly collinear.

        Each column is regressed on the others, with an intercept only if ``centred`` is set.
        """
        indices = np.array([self.columns.index(column) for column in columns], int)
        gram = (
            self.scatter
            if centred
            else self.scatter + self.count * np.outer(self.means, self.means)
        )
        vifs = {}
        for column, target in zip(columns, indices):
            predictors = indices[indices != target]
            coef = np.linalg.lstsq(
                gram[np.ix_(predictors, predictors)],
                gram[predictors, target],
                rcond=None,
            )[0]
            total_ss = gram[target, target]
            residual_ss = total_ss - coef @ gram[predictors, target]
            vifs[column] = (
                max(float(total_ss / residual_ss), 1.0)
                if residual_ss * COLLINEARITY_THRESHOLD > total_ss
                else None
            )
        return vifs
