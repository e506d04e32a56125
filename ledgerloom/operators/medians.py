"""Exact medians for groups of any size.

Spark's ``median`` holds all of a group's distinct values in one task. This module first bounds the median using a
quantile sketch with a known rank error. A second pass ranks the values within the bounds and only counts the rest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.syntax import names, quoted
from ledgerloom.operators.joins import join_per_key_aggregate
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.workspace import materialize_to_parquet

# The sketch's relative rank error is at most 1 / ACCURACY. The bounds allow five times that on each side.
ACCURACY = 10_000
_QUANTILE_MARGIN = 5 / ACCURACY


def aggregate_with_median(
    rows: DataFrame, key: Sequence[str], value: str, /, **aggregates: str
) -> DataFrame:
    """Compute ``aggregates`` and the exact ``median`` of the double column ``value`` for each non-null key.

    The median averages the middle two values for an even count and is null if there are none. Reads ``rows`` twice.
    """
    value = quoted(value)
    bounds = f"approx_percentile({value}, array({0.5 - _QUANTILE_MARGIN}, {0.5 + _QUANTILE_MARGIN}), {ACCURACY})"
    group_stats = materialize_to_parquet(
        aggregate_by_key(
            rows, key, **aggregates, _size=f"count({value})", _bracket=bounds
        ),
        "brackets",
    )

    clamped = f"""CASE
        WHEN {value} < _bracket[0] THEN double('-inf')
        WHEN {value} > _bracket[1] THEN double('inf')
        ELSE {value} END"""
    with_bounds = join_per_key_aggregate(
        rows.filter(f"{value} IS NOT NULL"),
        group_stats.select(*key, "_size", "_bracket"),
        key,
        "inner",
    )
    value_counts = aggregate_by_key(
        with_bounds.selectExpr("*", f"{clamped} AS _value"),
        [*key, "_size", "_value"],
        _n="count(*)",
    )
    ranked = value_counts.selectExpr(
        "*", f"sum(_n) OVER (PARTITION BY {names(key)} ORDER BY _value) AS _through"
    )
    lower, upper = (
        f"min(IF(_through >= {rank}, _value, NULL))"
        for rank in ("(_size + 1) div 2", "_size div 2 + 1")
    )
    medians = aggregate_by_key(ranked, key, median=f"{lower} / 2 + {upper} / 2")
    return group_stats.drop("_size", "_bracket").join(medians, list(key), "left")
