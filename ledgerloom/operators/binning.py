"""Feature binning, by explicit rules or by chi-square merging against a binary label."""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ledgerloom.functions.syntax import sql_literal, quoted
from ledgerloom.operators.histograms import Histogram, build_label_histograms
from ledgerloom.operators.wide import wide_select
from ledgerloom.sources.tables import create_report_df

MAX_CATEGORIES = 5
MAX_BINS = 5
MIN_BIN_SHARE = 0.05
MAX_INITIAL_BINS = 100
NO_BIN = -1

# Ascending cut points such as (0.2, 0.4), or conditions such as ("==0", "==1", ">=2").
BinRule = Sequence[float] | Sequence[str]

_CONDITION_PATTERN = re.compile(r"\s*(==|!=|<=|>=|<|>)(.+)")


def apply_bins(df: DataFrame, rules: Mapping[str, BinRule]) -> DataFrame:
    """Replace each column that has a rule with its bin index.

    The index is the number of cut points strictly below the value, or the position of the first matching condition.
    Unmatched values get ``NO_BIN``.
    """
    return wide_select(
        df,
        dict.fromkeys(df.columns)
        | {c: _bin_index_sql(quoted(c), rule) for c, rule in rules.items()},
    )


def _bin_index_sql(value: str, rule: BinRule) -> str:
    if any(isinstance(item, str) for item in rule):
        predicates = [f"{value} {_condition_to_sql(condition)}" for condition in rule]
    else:
        predicates = [
            *(f"{value} <= {sql_literal(cut)}" for cut in sorted(rule)),
            f"{value} IS NOT NULL",
        ]
    return f"CASE {' '.join(f'WHEN {predicate} THEN {i}' for i, predicate in enumerate(predicates))} ELSE {NO_BIN} END"


def _condition_to_sql(condition: str) -> str:
    if not (match := _CONDITION_PATTERN.fullmatch(condition)):
        raise ValueError(
            f"{condition!r} is not a comparison with a number, such as '>=2'"
        )
    return f"{match[1]} {sql_literal(float(match[2]))}"


class Bin(NamedTuple):
    """Label counts for values above the previous bin's upper bound, up to and including ``largest``."""

    largest: float
    n_good: int
    n_bad: int

    @property
    def size(self) -> int:
        return self.n_good + self.n_bad


class InitialBins(NamedTuple):
    bins: list[Bin]
    is_numerical: bool


def compute_initial_bins(
    df: DataFrame, features: Sequence[str], label: str = "label"
) -> dict[str, InitialBins]:
    """Split each feature into at most ``MAX_INITIAL_BINS`` bins: one per distinct value, or else by exact percentiles.

    This is the only step of binning that reads the data.
    """

    def select_cells(histogram: Histogram) -> np.ndarray:
        mask = np.full(len(histogram.sizes), len(histogram.fences) <= MAX_INITIAL_BINS)
        mask[_find_bin_end_cells(histogram)] = True
        # Keep enough boundaries to still detect that there are more distinct values than bins.
        mask[1::2][: MAX_INITIAL_BINS + 1] = True
        return mask

    result = {}
    for feature, histogram in build_label_histograms(
        df, features, label, select_cells
    ).items():
        ends = _find_bin_end_cells(histogram)
        counts = (
            np.diff(np.cumsum(cells)[ends], prepend=0).tolist()
            for cells in (histogram.goods, histogram.bads)
        )
        bins = list(map(Bin, histogram.fences[ends // 2].tolist(), *counts))
        result[feature] = InitialBins(bins, len(histogram.fences) > MAX_CATEGORIES)
    return result


def _find_bin_end_cells(histogram: Histogram) -> np.ndarray:
    """Return the index of the last histogram cell of each initial bin."""
    if len(histogram.fences) <= MAX_INITIAL_BINS:
        return np.arange(1, len(histogram.sizes), 2)
    cum_counts = np.cumsum(histogram.sizes)
    return np.unique(
        np.searchsorted(
            cum_counts * MAX_INITIAL_BINS,
            cum_counts[-1] * np.arange(1, MAX_INITIAL_BINS + 1),
        )
    )


def chi_merge(
    bins: list[Bin],
    max_bins: int = MAX_BINS,
    min_share: float = MIN_BIN_SHARE,
    monotone: bool = False,
) -> tuple[int, list[Bin]]:
    """Merge a feature's adjacent bins that have similar label distributions (Kerber, "ChiMerge", 1992).

    With ``monotone``, the limit on the number of bins is lowered until the bad rate is monotonic.
    Returns the limit that was used and the bins.
    """
    candidates = _iter_merged_bins(bins, max_bins, min_share)
    return next(
        (limit, merged)
        for limit, merged in candidates
        if not monotone or has_monotone_bad_rate(merged)
    )


def compute_numerical_bins(
    df: DataFrame, features: Sequence[str], label: str = "label", monotone: bool = False
) -> DataFrame:
    """Return the :func:`chi_merge` bins of each numerical feature. The last bin has a null ``upper_cut``."""
    records = []
    for feature, initial in compute_initial_bins(df, features, label).items():
        if initial.is_numerical:
            limit, bins = chi_merge(initial.bins, monotone=monotone)
            for index, bin_ in enumerate(bins):
                cut = bin_.largest if index < len(bins) - 1 else None
                records.append(
                    (
                        feature,
                        index,
                        limit,
                        cut,
                        bin_.n_good,
                        bin_.n_bad,
                        bin_.n_bad / bin_.size,
                    )
                )
    schema = "feature string, bin int, max_bins int, upper_cut double, n_good bigint, n_bad bigint, bad_rate double"
    return create_report_df(df.sparkSession, records, schema)


def _iter_merged_bins(
    bins: list[Bin], max_bins: int, min_share: float
) -> Iterator[tuple[int, list[Bin]]]:
    """Yield the merged bins for each limit from ``max_bins`` down to 1. All ties go to the leftmost candidate.

    Single-class bins are merged first, then the most similar adjacent pairs until the limit is met, then bins below
    ``min_share``. The second step is greedy, so each limit resumes it from where the previous limit stopped.
    """
    total = sum(bin_.size for bin_ in bins)
    while len(bins) > 1 and (
        pure_indices := [
            i for i, bin_ in enumerate(bins) if not (bin_.n_good and bin_.n_bad)
        ]
    ):
        bins = _merge_with_neighbour(bins, pure_indices[0])
    for limit in range(max_bins, 0, -1):
        while len(bins) > limit:
            bins = _merge_most_similar_pair(bins, range(len(bins) - 1))
        merged = bins
        while (
            len(merged) > 1
            and min(sizes := [bin_.size for bin_ in merged]) / total < min_share
        ):
            merged = _merge_with_neighbour(merged, sizes.index(min(sizes)))
        yield limit, merged


def has_monotone_bad_rate(bins: Sequence[Bin]) -> bool:
    """Return whether the bad rate is non-decreasing or non-increasing across the bins."""
    diffs = [
        right.n_bad * left.size - left.n_bad * right.size
        for left, right in pairwise(bins)
    ]
    return all(diff >= 0 for diff in diffs) or all(diff <= 0 for diff in diffs)


def _merge_with_neighbour(bins: list[Bin], index: int) -> list[Bin]:
    return _merge_most_similar_pair(
        bins, range(max(index - 1, 0), min(index + 1, len(bins) - 1))
    )


def _merge_most_similar_pair(bins: list[Bin], left_candidates: range) -> list[Bin]:
    index = min(left_candidates, key=lambda i: _chi_square(bins[i], bins[i + 1]))
    left, right = bins[index : index + 2]
    merged = Bin(right.largest, left.n_good + right.n_good, left.n_bad + right.n_bad)
    return [*bins[:index], merged, *bins[index + 2 :]]


def _chi_square(left: Bin, right: Bin) -> float:
    (_, a, b), (_, c, d) = left, right
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    return (
        round((a + b + c + d) * (a * d - b * c) ** 2 / margins, 9) if margins else 0.0
    )
