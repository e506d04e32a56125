"""Pair each document with the next one in id order, using one shuffle of the texts and no global sort.

Only the ids are ranked and split into equal-sized slices. Documents are assigned to slices by a broadcast join, and each
slice is sorted independently. The first row of each slice is also copied to the end of the previous one as an overlap row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.columns import unique_column_name
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.operators.running import with_running_aggregates
from ledgerloom.workspace import materialize_to_parquet

# Slices grow beyond the minimum size as needed to cap the slice count, which bounds the size of the broadcast.
MIN_SLICE_IDS = 256
MAX_SLICES = 1_000_000


def with_next_document(
    docs: DataFrame, columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Add or replace ``next``, a struct of the given ``columns`` from the next row by descending ``doc_id``.

    The last row wraps around to the first, so a single row is paired with itself. Null ids sort last and ties are broken
    by ``text``, so duplicate rows are adjacent. Empty input returns no rows.
    """
    doc_id, (scale_col, index_col, target_col) = F.col("doc_id"), (
        unique_column_name(docs, name) for name in ("scale", "link", "visit")
    )
    slice_index = _build_slice_index(docs.select(doc_id.cast("long")))
    max_slice, scales = slice_index.agg(F.max("slice"), F.collect_set("scale")).first()
    entry = F.col(index_col)
    join_condition = (
        (F.col(scale_col) == entry["scale"])
        & F.expr(f"bigint(doc_id) >> {scale_col}").eqNullSafe(entry["bucket"])
        & (doc_id.isNull() | doc_id.between(entry["bottom"], entry["top"]))
    )
    docs_by_scale = docs.withColumn(
        scale_col, F.explode(F.lit(scales).cast("array<int>"))
    )
    joined = docs_by_scale.join(
        F.broadcast(slice_index.select(F.struct("*").alias(index_col))), join_condition
    )

    primary = F.struct(entry["slice"].alias("slice"), F.lit(False).alias("is_guest"))
    overlap = F.struct(
        ((entry["slice"] + 1) % ((max_slice or 0) + 1)).alias("slice"),
        F.lit(True).alias("is_guest"),
    )
    targets = F.when(
        doc_id.eqNullSafe(entry["top"]), F.array(primary, overlap)
    ).otherwise(F.array(primary))
    slice_window = Window.partitionBy(f"{target_col}.slice").orderBy(
        f"{target_col}.is_guest", doc_id.desc_nulls_last(), "text"
    )
    # Use one lead per column: a struct would be built before the shuffle and shuffled in addition to its source columns.
    next_struct = F.struct(
        *(F.lead(name).over(slice_window).alias(name) for name in columns)
    )
    with_next = joined.withColumn(target_col, F.explode(targets)).withColumn(
        "next", next_struct
    )
    return with_next.filter(~F.col(target_col)["is_guest"]).drop(
        scale_col, index_col, target_col
    )


def _build_slice_index(ids: DataFrame) -> DataFrame:
    """Return the ``bottom`` and ``top`` id of each ``slice``, with one row per ``id >> scale`` bucket that it spans.

    ``scale`` grows with the slice's id range in steps of four bits, so few slices share a ``bucket`` even when the ids
    are skewed. The null id, if present, is slice 0.
    """
    n_rows, n_ids = ids.agg(F.count("*"), F.count("doc_id")).first()
    slice_size = max(MIN_SLICE_IDS, -(-n_ids // MAX_SLICES))
    rank_offset = slice_size - 2 if n_ids < n_rows else -1
    ranked = with_running_aggregates(ids.distinct(), [], ["doc_id"], place=("sum", "1"))
    sliced = ranked.selectExpr(
        "doc_id", f"(place + {rank_offset}) div {slice_size} AS slice"
    )
    scale_expr = "least(4 * int(ceil(log2(1 + coalesce(double(top) - bottom, 0)) / 4)), 60) AS scale"
    bounds = aggregate_by_key(
        sliced, ["slice"], bottom="min(doc_id)", top="max(doc_id)"
    ).selectExpr("*", scale_expr)
    return materialize_to_parquet(
        bounds.selectExpr(
            "*", "explode_outer(sequence(bottom >> scale, top >> scale)) AS bucket"
        ),
        "slices",
    )
