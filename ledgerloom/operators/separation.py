"""Discriminatory power of a score or feature: KS statistic, AUC, accuracy ratio and score bands."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from ledgerloom.functions.numbers import safe_divide
from ledgerloom.functions.syntax import sql_literal
from ledgerloom.operators.histograms import Histogram, build_label_histograms
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.operators.running import scan_slices, slice_by_range
from ledgerloom.sources.tables import create_report_df
from ledgerloom.workspace import materialize

MAX_ERROR = 0.004


def compute_separation_metrics(counts: DataFrame) -> DataFrame:
    """Compute the exact KS, AUC and accuracy ratio from ``score``, ``n_good`` and ``n_bad`` columns.

    A higher score means lower risk. Tied scores are grouped, and a tied good-bad pair counts as half concordant.
    """
    score_counts = aggregate_by_key(
        counts, ["score"], goods="sum(n_good)", bads="sum(n_bad)"
    )
    sliced = slice_by_range(score_counts, [], ["score"])
    totals = sliced.selectExpr(
        "struct(double(sum(goods)) AS goods, double(sum(bads)) AS bads)"
    ).scalar()
    return (
        scan_slices(
            sliced,
            [],
            ["score"],
            goods_through=("sum", "goods"),
            bads_through=("sum", "bads"),
        )
        .withColumn("total", totals)
        .selectExpr(
            "coalesce(sum(goods), 0) AS n_good",
            "coalesce(sum(bads), 0) AS n_bad",
            f"max(abs({safe_divide('bads_through', 'total.bads')} - {safe_divide('goods_through', 'total.goods')})) AS ks",
            f"sum({safe_divide('goods * (bads_through - bads / 2)', 'total.goods * total.bads')}) AS auc",
        )
        .selectExpr("*", "2 * auc - 1 AS ar")
    )


def approximate_separation_metrics(
    df: DataFrame,
    features: Sequence[str],
    label_col: str = "label",
    max_error: float = MAX_ERROR,
) -> DataFrame:
    """Approximate each feature's KS and accuracy ratio to within ``max_error``. A higher value means higher risk.

    Values between two histogram boundaries are treated as tied. The resulting error is at most that bin's share of
    goods or of bads, whichever is smaller, so bins are split until that share is within the tolerance.
    """

    def select_bins_to_refine(histogram: Histogram) -> np.ndarray:
        goods, bads = histogram.goods, histogram.bads
        mask = (goods > max_error * goods.sum()) & (bads > max_error * bads.sum())
        mask[1::2] = True
        return mask

    results = []
    for feature, histogram in build_label_histograms(
        df, features, label_col, select_bins_to_refine
    ).items():
        goods, bads = histogram.goods, histogram.bads
        n_good = int(goods.sum())
        n_bad = int(bads.sum())
        ks = None
        ar = None
        if n_good and n_bad:
            goods, bads = goods / n_good, bads / n_bad
            ks = float(np.abs(np.cumsum(bads - goods)).max())
            ar = float(2 * bads @ (np.cumsum(goods) - goods / 2) - 1)
        results.append((feature, n_good, n_bad, ks, ar))
    return create_report_df(
        df.sparkSession,
        results,
        "feature string, n_good bigint, n_bad bigint, ks double, ar double",
    )


def compute_score_bands(scored: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compute account counts and bad rates per equal-width ``score`` band, including empty bands.

    ``label`` may be null.
    """
    score_counts = materialize(
        aggregate_by_key(
            scored,
            ["score"],
            n="count(*)",
            bad="count_if(label = 1)",
            known="count_if(label IN (0, 1))",
        )
    )
    min_score, max_score = score_counts.selectExpr("min(score)", "max(score)").first()
    edges = (
        []
        if min_score is None
        else np.histogram_bin_edges([min_score, max_score], n_bands).tolist()
    )
    band_sql = " + ".join(
        ["0", *(f"int(score >= {sql_literal(edge)})" for edge in edges[1:-1])]
    )
    band_counts = aggregate_by_key(
        score_counts.selectExpr("*", f"{band_sql} AS band"),
        ["band"],
        n="sum(n)",
        bad="sum(bad)",
        known="sum(known)",
    )
    all_bands = create_report_df(
        scored.sparkSession,
        zip(range(n_bands), edges, edges[1:]),
        "band int, lower_score double, upper_score double",
    )
    return all_bands.join(band_counts, "band", "left").selectExpr(
        *all_bands.columns,
        "coalesce(n, 0) AS accounts",
        "coalesce(bad, 0) AS bads",
        f"{safe_divide('bad', 'known')} AS bad_rate",
    )
