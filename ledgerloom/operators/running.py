"""Running sums, minimums and maximums over groups of any size.

A window function processes each group in one task. This module range-partitions the rows into slices of about equal
size and scans each independently. A group that spans slices carries its totals forward from the preceding ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.syntax import names, quoted
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.workspace import materialize

SLICE_COLUMN = "_slice"

_COMBINE_TEMPLATES = {
    "sum": "coalesce({carried} + {local}, {carried}, {local})",
    "max": "greatest({carried}, {local})",
    "min": "least({carried}, {local})",
}


def slice_by_range(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition by (key, order) and add the partition ID as ``SLICE_COLUMN``, non-decreasing in that order.

    Range boundaries are sampled, so the result is checkpointed to ensure every consumer sees the same slices.
    """
    return materialize(
        rows.repartitionByRange(*key, *order).selectExpr(
            "*", f"spark_partition_id() AS {SLICE_COLUMN}"
        )
    )


def scan_slices(
    sliced: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    /,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Like :func:`with_running_aggregates`, for rows that already have ``SLICE_COLUMN``. Keeps it for further scans."""
    # Wrap the key in a struct to make the join null-safe. For an empty key, a constant would trigger Spark's
    # unpartitioned window warning, even though the window below sees only one row per slice.
    group_key = f"struct({names(key)})" if key else f"{SLICE_COLUMN} >= 0"
    sliced = sliced.selectExpr("*", f"{group_key} AS _group")

    slice_totals = aggregate_by_key(
        sliced,
        [SLICE_COLUMN, "_group"],
        **{n: f"{fn}({value})" for n, (fn, value) in aggregates.items()},
    )
    slice_window = f"PARTITION BY _group ORDER BY {SLICE_COLUMN}"
    preceding_window = (
        f"OVER ({slice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    preceding_totals = slice_totals.selectExpr(
        SLICE_COLUMN,
        "_group",
        f"row_number() OVER ({slice_window}) > 1 AS _continues",
        *(
            f"{fn}({name}) {preceding_window} AS _carried_{name}"
            for name, (fn, _) in aggregates.items()
        ),
    ).filter("_continues")

    running_window = f"OVER (PARTITION BY {names([SLICE_COLUMN, *key])} ORDER BY {names(order)} ROWS UNBOUNDED PRECEDING)"
    local_totals = sliced.selectExpr(
        "*",
        *(
            f"{fn}({value}) {running_window} AS _local_{n}"
            for n, (fn, value) in aggregates.items()
        ),
    )
    # Only a slice's first group can continue an earlier slice, so at most one row per shuffle partition is broadcast.
    return local_totals.join(
        F.broadcast(preceding_totals), [SLICE_COLUMN, "_group"], "left"
    ).selectExpr(
        *(quoted(column) for column in sliced.columns if column != "_group"),
        *(
            _COMBINE_TEMPLATES[fn].format(
                carried=f"_carried_{name}", local=f"_local_{name}"
            )
            + f" AS {name}"
            for name, (fn, _) in aggregates.items()
        ),
    )


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    /,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over each key's rows, up to and including the current row.

    Aggregates are given as ``name=(function, value)``, where the function is ``sum``, ``max`` or ``min`` and the value
    is a SQL expression. For example, ``row_number=("sum", "1")`` numbers the rows. ``order`` must be unique within a
    key. An empty key treats the whole table as one group.
    """
    return scan_slices(slice_by_range(rows, key, order), key, order, **aggregates).drop(
        SLICE_COLUMN
    )
