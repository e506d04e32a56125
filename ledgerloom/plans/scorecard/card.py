"""A fitted scorecard (cut points, weights of evidence and coefficients) and its account scoring logic."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.syntax import sql_literal
from ledgerloom.operators.woe import WoeEncoding
from ledgerloom.plans.scorecard.features import (
    HAS_ALL_MONTHS,
    HAS_CREDIT_LIMIT,
    compute_account_features,
    derive_features,
)
from ledgerloom.sources.tables import create_report_df
from ledgerloom.sources.versioned_table import VersionedTable, overwrite_table

# Odds of 1:1 score 500, and each additional 50 points halves the odds of default.
BASE_POINTS = 500
POINTS_TO_HALVE_ODDS = 50

CARD_SCHEMA = """
    feature string, bin int, lower_cut double, upper_cut double, n_good bigint, n_bad bigint, woe double, iv double,
    coef double, p_value double, intercept double"""


def points(log_odds: str) -> str:
    """Return a SQL expression that converts the log-odds of default to a score."""
    return f"{BASE_POINTS} - {sql_literal(POINTS_TO_HALVE_ODDS / math.log(2))} * ({log_odds})"


class ScorecardBin(NamedTuple):
    """A feature bin covering (lower_cut, upper_cut]. Unbounded edges are None."""

    feature: str
    bin: int
    lower_cut: float | None
    upper_cut: float | None
    n_good: int
    n_bad: int
    woe: float
    iv: float | None
    coef: float
    p_value: float | None


@dataclass(frozen=True)
class Scorecard:
    """A scorecard whose few dozen bins are inlined as SQL literals, so scoring needs no join or Python UDF."""

    intercept: float
    lines: Sequence[ScorecardBin]

    @classmethod
    def assemble(
        cls,
        cuts: Mapping[str, Sequence[float]],
        encoding: WoeEncoding,
        intercept: float,
        coefs: Mapping[str, float],
        p_values: Mapping[str, float] | None = None,
    ) -> "Scorecard":
        bins = []
        for feature, coef in coefs.items():
            edges = [None, *map(float, cuts[feature]), None]
            feature_stats = (encoding.iv(feature), coef, (p_values or {}).get(feature))
            for bin_index, bounds in enumerate(zip(edges, edges[1:])):
                bin_stats = encoding.bins[feature].get(bin_index)
                counts = (bin_stats.n_good, bin_stats.n_bad) if bin_stats else (0, 0)
                bins.append(
                    ScorecardBin(
                        feature,
                        bin_index,
                        *bounds,
                        *counts,
                        encoding.woe(feature, bin_index),
                        *feature_stats,
                    )
                )
        return cls(intercept, sorted(bins))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        rows = VersionedTable(spark, path).read().collect()
        return cls(
            rows[0].intercept,
            sorted(ScorecardBin(*row[:-1]) for row in rows if row.feature is not None),
        )

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Save the scorecard, overwriting any previous version, and return the stored bins."""
        # A scorecard with no features stores its intercept in an otherwise null placeholder row.
        rows = self.lines or [(None,) * len(ScorecardBin._fields)]
        scorecard_df = create_report_df(
            spark, [(*row, self.intercept) for row in rows], CARD_SCHEMA
        )
        return overwrite_table(scorecard_df, path).filter("feature IS NOT NULL")

    @property
    def features(self) -> list[str]:
        return sorted({bin_.feature for bin_ in self.lines})

    def by_bin(self, feature: str, value_fn: Callable[[ScorecardBin], float]) -> str:
        """Return a SQL expression that maps the ``feature`` column to ``value_fn`` of its matching bin."""
        *bounded_bins, last_bin = (
            bin_ for bin_ in self.lines if bin_.feature == feature
        )
        expr = sql_literal(value_fn(last_bin))
        for bin_ in reversed(bounded_bins):
            expr = f"IF({feature} <= {sql_literal(bin_.upper_cut)}, {sql_literal(value_fn(bin_))}, {expr})"
        return expr

    def log_odds(self) -> str:
        """Return a SQL expression for the log-odds of default, using columns named after the features."""
        terms = (
            self.by_bin(feature, lambda bin_: bin_.coef * bin_.woe)
            for feature in self.features
        )
        return " + ".join([sql_literal(self.intercept), *terms])

    def score(self, accounts: DataFrame) -> DataFrame:
        """Return the log-odds and score of each account whose features can be computed."""
        return (
            compute_account_features(accounts, self.features)
            .selectExpr("account_id", "label", f"{self.log_odds()} AS log_odds")
            .selectExpr("*", f"{points('log_odds')} AS score")
        )

    def triage(self, accounts: DataFrame) -> DataFrame:
        """Return every account with its score, or with a null score and a ``status`` giving the reason."""
        status = f"""CASE
            WHEN ({HAS_CREDIT_LIMIT}) IS NOT TRUE THEN 'bad_limit'
            WHEN {HAS_ALL_MONTHS} THEN 'scored'
            ELSE 'missing_months' END"""
        accounts_with_status = accounts.selectExpr(
            "* EXCEPT (loan_amount)",
            "nullif(loan_amount, 0) AS loan_amount",
            f"{status} AS status",
        )
        return derive_features(
            accounts_with_status, ["account_id", "status"], self.features
        ).selectExpr(
            "account_id",
            "status",
            f"IF(status = 'scored', {points(self.log_odds())}, NULL) AS score",
        )
