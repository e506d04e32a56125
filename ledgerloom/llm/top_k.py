"""Exact top-k search by inner product, with the three-phase uniform threshold algorithm (Cao and Wang, 2004).

A row's score is the sum of its partial scores in ``m`` :mod:`~ledgerloom.llm.score_lists`.

1. Merge the heads of the local lists and compute the full scores of their rows. The k-th best score is the *cutoff*,
   a lower bound on the scores in the result.
2. Partial scores may be negative and their ranges differ by list, so each list uses its k-th entry as a baseline. If
   the baselines sum to ``cutoff + gap``, a row that reaches the cutoff is at most ``gap / m`` below the baseline in at
   least one list. Send this uniform threshold to all tiles, which return every entry that meets it.
3. Use those entries to raise the cutoff and compute an upper bound on each row's score. Fetch the missing entries of
   the rows that can still reach the cutoff, then rank by exact score.

Duplicate vectors would all tie at the cutoff, so they are pruned first: queries are deduplicated, and among identical
rows only those with the smallest ids are kept. Nothing is collected to the driver.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.score_lists import ScoreLists, TilingConfig
from ledgerloom.operators.joins import join_per_key_aggregate
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.workspace import materialize_to_parquet

DEFAULT_K = 5
QUANTISATION_SCALE = 256
# Length of a list head as a multiple of the search depth. Longer heads tighten the cutoff without changing the result.
HEAD_FACTOR = 8

_MIN_SCORE = -(2**63)


def quantise_vector(vector: Column, scale: int = QUANTISATION_SCALE) -> Column:
    """Quantise each component to ``floor(scale * x)``, computed in double precision.

    Returns null if the vector is null or any component is null or not finite.
    """
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_K,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and a ``vector`` of integers; other columns are ignored. A query never matches its own
    id, and ties are broken by the smaller id. ``tiling`` does not change the result.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are zero-padded.
    An id with several rows is ranked once, by its best score. If either input is empty, so is the result. A product
    that overflows 64 bits raises an error instead of producing a wrong rank.
    """
    # Search for k + 1 results, because self-matches are only removed at the end.
    depth = k + 1
    valid_queries = _filter_valid_vectors(queries)
    distinct_queries = materialize_to_parquet(
        valid_queries.select("vector").distinct().withColumn("query", _unique_row_id()),
        "distinct-queries",
    )
    candidates = materialize_to_parquet(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors), depth).withColumn(
            "row", _unique_row_id()
        ),
        "contending-rows",
    )
    lists = ScoreLists(distinct_queries, candidates, tiling)

    heads, initial_top_k = _collect_list_heads(lists, depth)
    thresholds = _compute_list_thresholds(
        heads.filter(F.col("place") <= depth),
        _compute_score_cutoffs(initial_top_k, depth),
        lists.n_lists,
    )
    entries = materialize_to_parquet(lists.reaching(thresholds), "entries")
    refined_cutoffs = _compute_score_cutoffs(
        _top_k_per_query(
            initial_top_k.union(lists.fully_seen(entries)), "query", depth
        ),
        depth,
    )
    top_k = _top_k_per_query(
        lists.resolved(
            entries, thresholds.drop("cutoff", "last_id").join(refined_cutoffs, "query")
        ),
        "query",
        depth,
    )

    query_ids = (
        valid_queries.distinct()
        .join(distinct_queries, "vector")
        .select("query", F.col("vec_id").alias("query_id"))
    )
    matches = join_per_key_aggregate(query_ids, top_k, ["query"], "inner").filter(
        "vec_id != query_id"
    )
    return (
        _rank_by_score(matches, "query_id")
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _unique_row_id() -> Column:
    """Generate unique row ids. They are non-deterministic, so materialize them before any downstream read."""
    return F.monotonically_increasing_id()


def _limit_duplicate_vectors(vectors: DataFrame, depth: int) -> DataFrame:
    """Keep the ``depth`` smallest ids per vector. Each task drops its excess rows before the shuffle."""
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        vectors.distinct()
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= depth)
        .drop("copy")
    )


def _collect_list_heads(lists: ScoreLists, depth: int) -> tuple[DataFrame, DataFrame]:
    """Return the top entries of each list, and the top ``depth`` of those rows per query by full score."""
    rank = F.row_number().over(
        Window.partitionBy("query", "list").orderBy(F.desc("partial"), "vec_id")
    )
    merged = (
        lists.local_best(depth)
        .withColumn("place", rank)
        .filter(F.col("place") <= HEAD_FACTOR * depth)
    )
    heads = materialize_to_parquet(merged, "list-heads")
    return heads, materialize_to_parquet(
        _top_k_per_query(lists.scored(heads), "query", depth), "leaders"
    )


def _compute_score_cutoffs(top_k: DataFrame, depth: int) -> DataFrame:
    """Return the score (``cutoff``) and id of each query's lowest-ranked candidate.

    A query with fewer than ``depth`` candidates gets the minimum cutoff, so any score qualifies.
    """
    cutoff = f"IF(count(*) = {depth}, min(score), {_MIN_SCORE}L)"
    return aggregate_by_key(
        top_k, ["query"], cutoff=cutoff, last_id="max_by(vec_id, (~score, vec_id))"
    )


def _compute_list_thresholds(
    heads: DataFrame, cutoffs: DataFrame, n_lists: int
) -> DataFrame:
    """Compute, per query and list, the minimum partial scores at which a row may tie or beat the cutoff."""

    def threshold_sql(gap: str) -> str:
        return f"coalesce(level - ({gap} - pmod({gap}, {n_lists})) div {n_lists}, {_MIN_SCORE}L)"

    thresholds = (
        aggregate_by_key(heads, ["query", "list"], level="min(partial)")
        .join(cutoffs, "query")
        .selectExpr(
            "*",
            f"sum(level) OVER (PARTITION BY query) - nullif(cutoff, {_MIN_SCORE}L) AS gap",
        )
        .selectExpr(
            "* EXCEPT (level, gap)",
            f"{threshold_sql('gap')} AS to_tie",
            f"{threshold_sql('gap - 1')} AS to_beat",
        )
    )
    return materialize_to_parquet(thresholds, "thresholds")


def _rank_by_score(scored: DataFrame, query_col: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(query_col).orderBy(F.desc("score"), "vec_id")
    )
    return aggregate_by_key(
        scored, [query_col, "vec_id"], score="max(score)"
    ).withColumn("rank", rank)


def _top_k_per_query(scored: DataFrame, query_col: str, depth: int) -> DataFrame:
    return _rank_by_score(scored, query_col).filter(F.col("rank") <= depth).drop("rank")
