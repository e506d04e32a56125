"""Weight of evidence (WoE): the log ratio of a bin's share of goods to its share of bads. Higher means lower risk."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from ledgerloom.functions.numbers import safe_divide
from ledgerloom.functions.syntax import sql_literal_list, names, quoted
from ledgerloom.operators.binning import NO_BIN
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.operators.wide import wide_select

# Added to both counts of a bin with no goods or no bads to keep its WoE finite.
SMOOTHING = 0.5


def compute_woe_table(
    binned_df: DataFrame, features: Sequence[str], label_col: str = "label"
) -> DataFrame:
    """Compute counts, ``woe`` and the feature's information value (``iv``) for each feature and non-empty bin."""
    over_feature = "OVER (PARTITION BY feature_no)"

    def share_sql(count_col: str) -> str:
        return safe_divide(
            f"{count_col} + IF(smoothed, {SMOOTHING}D, 0D)",
            f"sum({count_col}) {over_feature}",
        )

    long_df = binned_df.selectExpr(
        f"{quoted(label_col)} AS label",
        f"posexplode(array({names(features)})) AS (feature_no, bin)",
    )
    return (
        aggregate_by_key(
            long_df, ["feature_no", "bin"], n_good="sum(1 - label)", n_bad="sum(label)"
        )
        .selectExpr("*", "n_good = 0 OR n_bad = 0 AS smoothed")
        .selectExpr(
            "*",
            f"{share_sql('n_good')} AS good_share",
            f"{share_sql('n_bad')} AS bad_share",
        )
        .selectExpr("*", "ln(good_share / bad_share) AS woe")
        .selectExpr(
            f"array({sql_literal_list(features)})[feature_no] AS feature",
            "bin",
            "n_good",
            "n_bad",
            "smoothed",
            "woe",
            f"sum((good_share - bad_share) * woe) {over_feature} AS iv",
        )
    )


@dataclass(frozen=True)
class WoeEncoding:
    """A model holding the collected output of :func:`compute_woe_table`: a few rows per feature at any data size."""

    bins: Mapping[str, Mapping[int, Row]]

    @classmethod
    def fit(
        cls, binned_df: DataFrame, features: Sequence[str], label_col: str = "label"
    ) -> "WoeEncoding":
        woe_rows = compute_woe_table(binned_df, features, label_col).collect()
        return cls(
            {
                feature: {row.bin: row for row in woe_rows if row.feature == feature}
                for feature in features
            }
        )

    def woe(self, feature: str, bin_id: int) -> float:
        """Return a bin's WoE, or 0 (neutral) if the bin is unseen or its WoE is undefined."""
        row = self.bins[feature].get(bin_id)
        return (row and row.woe) or 0.0

    def iv(self, feature: str) -> float | None:
        return next((row.iv for row in self.bins[feature].values()), None)

    def largest_share(self, feature: str) -> float:
        bin_sizes = [row.n_good + row.n_bad for row in self.bins[feature].values()]
        return max(bin_sizes) / sum(bin_sizes)

    def encode(self, binned_df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace bin numbers with their WoE values, which are inlined as literals to avoid a join."""

        def woe_sql(feature: str) -> str:
            bin_ids = range(NO_BIN, max(self.bins[feature], default=NO_BIN) + 1)
            woe_literals = sql_literal_list(
                self.woe(feature, bin_id) for bin_id in bin_ids
            )
            return f"coalesce(get(array({woe_literals}), {quoted(feature)} + {-NO_BIN}), 0D)"

        return wide_select(
            binned_df,
            dict(
                (c + suffix, woe_sql(c)) if c in self.bins else (c, None)
                for c in binned_df.columns
            ),
        )
