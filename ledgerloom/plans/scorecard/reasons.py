"""Reason codes that explain an account's score by the points earned and lost on each feature."""

import math
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.functions.syntax import sql_literal_list
from ledgerloom.plans.scorecard.card import POINTS_TO_HALVE_ODDS, Scorecard
from ledgerloom.plans.scorecard.features import compute_account_features

# Compare points lost at this precision so that floating-point error cannot create a reason code or break a tie.
POINTS_PRECISION = Decimal("0.000001")

_BIN_EXPLANATION_TYPE = "struct<feature: string, bin: int, woe: double, points: double, points_lost: double, is_reason: boolean>"


class _BinExplanation(NamedTuple):
    feature: str
    bin: int
    woe: float | None = None
    points: float | None = None
    points_lost: float | None = None

    @property
    def severity(self) -> Decimal:
        return Decimal(repr(self.points_lost or 0.0)).quantize(
            POINTS_PRECISION, ROUND_HALF_UP
        )


def compute_reason_codes(card_path: str, accounts: DataFrame) -> DataFrame:
    """Return the ``bin``, ``woe`` and ``points`` for each eligible account and feature of the saved scorecard.

    ``points_lost`` is the shortfall from the feature's highest-scoring bin, among bins with training observations.
    ``reason_no`` ranks the features that lost points, breaking ties by feature name.

    Points depend only on the bin, so all bins are ranked once on the driver and each account just sorts the ranks of
    its own bins. This needs no shuffle, join or Python UDF.
    """
    card = Scorecard.load(accounts.sparkSession, card_path)
    explanations = (
        entry
        for feature in card.features
        for entry in _explain_feature_bins(card, feature)
    )
    ranked = sorted(
        explanations, key=lambda entry: (-entry.severity, entry.feature.encode())
    )
    rank_by_bin = {
        (entry.feature, entry.bin): rank for rank, entry in enumerate(ranked)
    }
    ranks_sql = ", ".join(
        card.by_bin(feature, lambda line: rank_by_bin[line[:2]])
        for feature in card.features
    )
    structs_sql = ", ".join(
        f"struct({sql_literal_list([*entry, entry.severity > 0])})" for entry in ranked
    )
    return (
        compute_account_features(accounts, card.features)
        .selectExpr(
            "account_id",
            f"posexplode(sort_array(CAST(array({ranks_sql}) AS array<int>))) AS (worse, place)",
        )
        .selectExpr(
            "*",
            f"CAST(array({structs_sql}) AS array<{_BIN_EXPLANATION_TYPE}>)[place] AS line",
        )
        .selectExpr(
            "account_id", "line.*", "IF(line.is_reason, worse + 1, NULL) AS reason_no"
        )
        .drop("is_reason")
    )


def _explain_feature_bins(card: Scorecard, feature: str) -> list[_BinExplanation]:
    """Explain each bin of a feature. If training saw only one class, its observed bins get null WoE and points."""
    lines = [line for line in card.lines if line.feature == feature]
    observed = [line for line in lines if line.n_good or line.n_bad]
    is_single_class = not (
        any(line.n_good for line in observed) and any(line.n_bad for line in observed)
    )
    bin_points = {
        line: 0.0 - POINTS_TO_HALVE_ODDS / math.log(2) * line.coef * line.woe
        for line in lines
    }
    max_points = max(map(bin_points.get, observed), default=-math.inf)
    return [
        (
            _BinExplanation(feature, line.bin)
            if is_single_class and line in observed
            else _BinExplanation(
                feature,
                line.bin,
                line.woe,
                bin_points[line],
                max(max_points - bin_points[line], 0.0),
            )
        )
        for line in lines
    ]
