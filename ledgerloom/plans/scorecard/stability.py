"""Monitor a saved scorecard for drift between its development population and a new population."""

from pyspark.sql import DataFrame

from ledgerloom.functions.numbers import safe_divide
from ledgerloom.functions.syntax import sql_literal
from ledgerloom.operators.binning import apply_bins
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.plans.scorecard.card import Scorecard
from ledgerloom.plans.scorecard.features import compute_account_features
from ledgerloom.sources.tables import create_report_df

_POPULATIONS = ("base", "new")
_BIN_SCHEMA = "feature string, bin int, lower_cut double, upper_cut double"
_METRICS_SCHEMA = (
    "n_base bigint, n_new bigint, base_bad_rate double, new_bad_rate double, psi double"
)


def build_stability_report(
    card_path: str, base_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Report each bin's count and bad rate in both populations, and its feature's population stability index (``psi``).

    If a bin is empty in either population, both counts are smoothed by adding 0.5, for the PSI calculation only.
    """
    spark = base_df.sparkSession
    card = Scorecard.load(spark, card_path)
    if not card.lines:
        return create_report_df(spark, [], f"{_BIN_SCHEMA}, {_METRICS_SCHEMA}")

    unpivoted_df = _unpivot_feature_bins(card, base_df, "base").union(
        _unpivot_feature_bins(card, new_df, "new")
    )
    stats_df = aggregate_by_key(
        unpivoted_df,
        ["feature", "bin"],
        **{f"n_{pop}": f"count_if(side = '{pop}')" for pop in _POPULATIONS},
        **{
            f"{pop}_bad_rate": f"avg(IF(side = '{pop}' AND label IN (0, 1), label, NULL))"
            for pop in _POPULATIONS
        },
    )
    bins_df = create_report_df(spark, [line[:4] for line in card.lines], _BIN_SCHEMA)
    joined_df = bins_df.join(stats_df, ["feature", "bin"], "left").fillna(
        0, ["n_base", "n_new"]
    )
    base_share, new_share = (
        safe_divide(
            f"n_{pop} + IF(least(n_base, n_new) = 0, 0.5D, 0D)",
            f"sum(n_{pop}) OVER (PARTITION BY feature)",
        )
        for pop in _POPULATIONS
    )
    return joined_df.selectExpr(
        "*", f"({new_share} - {base_share}) * ln({new_share} / {base_share}) AS shift"
    ).selectExpr("* EXCEPT (shift)", "sum(shift) OVER (PARTITION BY feature) AS psi")


def _unpivot_feature_bins(
    card: Scorecard, accounts: DataFrame, population: str
) -> DataFrame:
    cuts = {
        name: [line.upper_cut for line in card.lines if line.feature == name][:-1]
        for name in card.features
    }
    stack_args = ", ".join(f"{sql_literal(name)}, int({name})" for name in cuts)
    return apply_bins(
        compute_account_features(accounts, card.features), cuts
    ).selectExpr(
        f"{sql_literal(population)} AS side",
        "label",
        f"stack({len(cuts)}, {stack_args}) AS (feature, bin)",
    )
