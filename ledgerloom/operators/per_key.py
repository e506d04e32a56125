"""Per-key aggregation and deduplication. Both use aggregates, so hot keys are reduced map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.syntax import names, quoted


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Run ``groupBy(key).agg(...)`` with the aggregates given as ``name="SQL"``."""
    return rows.groupBy(*key).agg(
        *(F.expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items())
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order`` for each key, with all its columns, including nulls."""
    return _select_one_per_key(rows, key, order, "max_by")


def earliest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order`` for each key, with all its columns, including nulls."""
    return _select_one_per_key(rows, key, order, "min_by")


def _select_one_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_fn: str
) -> DataFrame:
    columns = rows.columns
    value_columns = [column for column in columns if column not in key]
    deduplicated = aggregate_by_key(
        rows,
        key,
        _row=f"{agg_fn}(struct({names(value_columns)}), struct({names(order)}))",
    )
    return deduplicated.selectExpr(
        *(quoted(c) if c in key else f"_row.{quoted(c)}" for c in columns)
    )
