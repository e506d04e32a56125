"""Data profiling functions, each computed in a single aggregation over the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from ledgerloom.functions.numbers import safe_divide
from ledgerloom.functions.syntax import sql_literal, sql_literal_list, quoted

HIGH_MISSING_THRESHOLD = 0.5
# Quantile estimates have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

_SUMMARY_FUNCTIONS = {
    "mean_value": "avg",
    "std_value": "stddev_samp",
    "min_value": "min",
    "max_value": "max",
}


def profile_columns(rows: DataFrame, identifiers: Sequence[str] = ()) -> DataFrame:
    """Report each column's type and missing rate, with summary statistics for numeric non-``identifiers`` columns."""
    profile_exprs = []
    for field in rows.schema:
        column = quoted(field.name)
        is_measure = (
            isinstance(field.dataType, NumericType) and field.name not in identifiers
        )
        stat_exprs = {
            name: f"{function}({column})" if is_measure else "NULL"
            for name, function in _SUMMARY_FUNCTIONS.items()
        }
        summaries = (f"double({expr}) AS {name}" for name, expr in stat_exprs.items())
        profile_exprs.append(
            f"struct({sql_literal(field.name)} AS column_name, {sql_literal(field.dataType.simpleString())} AS data_type, "
            f"count(*) AS row_count, count({column}) AS non_null, {', '.join(summaries)})"
        )
    missing_rate = safe_divide("row_count - non_null", "row_count")
    return _aggregate_to_rows(rows, profile_exprs).selectExpr(
        "column_name",
        "data_type",
        "row_count",
        "non_null",
        f"{missing_rate} AS missing_rate",
        f"coalesce({missing_rate} > {HIGH_MISSING_THRESHOLD}, false) AS mostly_missing",
        *_SUMMARY_FUNCTIONS,
    )


def approximate_percentiles(
    rows: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[float],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Return the non-null count ``n`` and an ``estimate`` (always an observed value) per column and percentile.

    Each column uses one mergeable sketch for all percentiles, so nothing is sorted and only sketches are shuffled.
    """
    probabilities = (
        f"array({sql_literal_list(percentile / 100 for percentile in percentiles)})"
    )
    sketches = [
        f"struct({sql_literal(column)} AS column_name, count({quoted(column)}) AS n, "
        f"percentile_approx(double({quoted(column)}), {probabilities}, {accuracy}) AS estimates)"
        for column in columns
    ]
    return (
        _aggregate_to_rows(rows, sketches)
        .selectExpr(
            "*",
            f"posexplode(array({sql_literal_list(percentiles)})) AS (place, percent)",
        )
        .selectExpr("column_name", "percent", "n", "estimates[place] AS estimate")
    )


def _aggregate_to_rows(rows: DataFrame, aggregates: Sequence[str]) -> DataFrame:
    return rows.selectExpr(f"array({', '.join(aggregates)}) AS summaries").selectExpr(
        "inline(summaries)"
    )
