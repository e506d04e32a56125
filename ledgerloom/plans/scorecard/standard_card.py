"""Analyst-defined bins and approved coefficients for scoring without training a new model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerloom.operators.binning import BinRule, apply_bins
from ledgerloom.operators.woe import WoeEncoding, compute_woe_table
from ledgerloom.plans.scorecard.card import Scorecard
from ledgerloom.plans.scorecard.features import (
    FEATURES,
    compute_account_features,
    filter_labelled,
)

# Cut points for the count features, keyed by feature prefix. All ratio features use five bins, cut at steps of 0.2.
COUNT_CUTS = {
    "max_delq": (0, 1),
    "m0_freq": (0, 1, 3, 5),
    "m1_freq": (0,),
    "m2_freq": (0,),
    "increase_urate": (0, 1, 3, 5),
}
RATIO_CUTS = (0.2, 0.4, 0.6, 0.8)
ANALYST_CUTS = {
    feature: COUNT_CUTS.get(feature.rpartition("_")[0], RATIO_CUTS)
    for feature in FEATURES
}

# Analyst-defined rules for merging categories that are rare or break bad rate monotonicity.
MERGED_CATEGORIES = {
    "max_delq_1m": ("==0", "==1", ">=2"),
    "max_delq_3m": ("==0", "==1", ">=2"),
    "max_delq_6m": ("==0", "==1", ">=2"),
    "m1_freq_3m": ("==0", ">=1"),
    "m2_freq_3m": ("==0", ">=1"),
    "m2_freq_12m": ("==0", ">=1"),
}

# The approved logistic regression model. Coefficients apply to the WoE-encoded features.
APPROVED_INTERCEPT = -1.800796
APPROVED_COEFFICIENTS = {
    "max_delq_3m": -0.804901,
    "avg_pay_3m": -0.420981,
    "increase_urate_6m": -1.401236,
    "avg_urate_1m": -0.665617,
    "m2_freq_3m": -0.680432,
    "m1_freq_6m": -0.060098,
    "max_delq_1m": -0.064856,
    "avg_pay_6m": -0.121531,
    "avg_urate_3m": -0.306087,
    "avg_urate_6m": -0.713439,
    "max_urate_6m": -0.403431,
    "m1_freq_12m": -0.105167,
}


def bin_accounts(
    accounts: DataFrame, rules: Mapping[str, BinRule] = ANALYST_CUTS
) -> DataFrame:
    """Bin the features in ``rules`` for each eligible account, using cut points or merge conditions."""
    return apply_bins(compute_account_features(accounts, list(rules)), rules)


def check_category_merges(
    accounts: DataFrame, rules: Mapping[str, BinRule] = MERGED_CATEGORIES
) -> DataFrame:
    """Report each merged group's share, bad rate and WoE, and whether its feature's bad rate is monotonic."""
    feature_window = "OVER (PARTITION BY feature)"
    return (
        compute_woe_table(filter_labelled(bin_accounts(accounts, rules)), list(rules))
        .selectExpr(
            "*", "n_good + n_bad AS accounts", "n_bad / (n_good + n_bad) AS bad_rate"
        )
        .selectExpr(
            "*",
            "bad_rate - lag(bad_rate) OVER (PARTITION BY feature ORDER BY bin) AS step",
        )
        .selectExpr(
            "feature",
            "bin",
            "accounts",
            f"accounts / sum(accounts) {feature_window} AS share",
            "bad_rate",
            f"coalesce(min(step) {feature_window} >= 0 OR max(step) {feature_window} <= 0, true) AS is_monotone",
            "woe",
            "iv",
        )
    )


def woe_encode_accounts(
    accounts: DataFrame, rules: Mapping[str, BinRule] = ANALYST_CUTS
) -> DataFrame:
    """Fit a WoE encoding on the labelled accounts and apply it to all eligible accounts."""
    binned_df = bin_accounts(accounts, rules)
    return WoeEncoding.fit(filter_labelled(binned_df), list(rules)).encode(
        binned_df, suffix="_woe"
    )


def build_approved_scorecard(accounts: DataFrame) -> Scorecard:
    """Build a scorecard from the approved coefficients and analyst-defined bins, fitting WoE on ``accounts``."""
    cuts = {feature: ANALYST_CUTS[feature] for feature in APPROVED_COEFFICIENTS}
    encoding = WoeEncoding.fit(
        filter_labelled(bin_accounts(accounts, cuts)), list(cuts)
    )
    return Scorecard.assemble(cuts, encoding, APPROVED_INTERCEPT, APPROVED_COEFFICIENTS)
