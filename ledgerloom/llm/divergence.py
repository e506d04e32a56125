"""Measure how the distribution of frequent terms diverges between the sources of each language.

Per-source and per-language counts are smoothed into *shares*: relative frequencies in parts per billion, so every
result is an exact integer that is independent of summation order. A term with shares ``p`` and ``q`` contributes
``(p - q)² / (p + q)``, rounded down. The sum over the vocabulary is the triangular discrimination (Topsøe, 2000),
which ranges from 0 for identical distributions to about two billion for disjoint ones.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.term_counts import (
    GROUP_KEY,
    SLOT_KEY,
    MemoryBudget,
    TermCounts,
    count_terms,
)
from ledgerloom.operators.joins import join_per_key_aggregate
from ledgerloom.workspace import materialize_to_parquet

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Additive smoothing: the pseudocount added to every term count.
SMOOTHING = 2
SHARE_SCALE = 1_000_000_000
# Each task compares two blocks of about this many sources on one vocabulary shard.
SOURCES_PER_BLOCK = 64


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    budget: MemoryBudget = MemoryBudget(),
    block_sources: int = SOURCES_PER_BLOCK,
) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, in columns ``part``, ``item``, ``value`` and a 1-based ``rank``.

    Part ``pair`` ranks every other source in the language by its divergence from this one. Part ``term`` ranks the
    ``top_terms`` terms that occur in the source and are overrepresented relative to its language, by their divergence.
    Ties are broken by ``item`` in UTF-8 order. ``budget`` and ``block_sources`` do not affect the result.

    A null ``text``, ``lang`` or ``source`` is treated as an empty string; other columns are ignored. Texts are not
    truncated and rows are not deduplicated. A source with no terms has a uniform distribution, and all pairs have
    value 0 in a language with no frequent terms. Empty input returns no rows.
    """
    term_counts = count_terms(docs, min_documents, budget)
    group_totals = materialize_to_parquet(
        _aggregate_group_totals(term_counts, block_sources), "source-groups"
    )
    shares = term_counts.counts.join(group_totals, GROUP_KEY).withColumn(
        "share", _scaled_share("count", "uses")
    )
    ranked_pairs = _rank_values(
        _compute_pairwise_divergences(shares, term_counts.shards), "pair"
    )
    return ranked_pairs.union(
        _rank_values(_find_overused_terms(shares, term_counts), "term").filter(
            F.col("rank") <= top_terms
        )
    )


def _aggregate_group_totals(term_counts: TermCounts, block_sources: int) -> DataFrame:
    """Sum frequent-term occurrences (``uses``) per language and source, and join the language-level totals."""
    group_totals = term_counts.counts.groupBy(*GROUP_KEY).agg(
        F.sum("count").alias("uses")
    )
    language_totals = (
        group_totals.unionByName(
            term_counts.shards.select("lang", "size"), allowMissingColumns=True
        )
        .groupBy("lang")
        .agg(
            F.sum("uses").alias("language_uses"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("n_terms"),
            F.ceil(F.count("source") / block_sources).alias("n_blocks"),
        )
    )
    return join_per_key_aggregate(group_totals, language_totals, ["lang"], "inner")


def _scaled_share(count: str, total: str) -> Column:
    """Compute the smoothed share. Uses decimals because scaling overflows 64 bits at about ten billion occurrences."""
    smoothed_total = f"nullif({total} + {SMOOTHING} * n_terms, 0)"
    return F.expr(
        f"1 + CAST({count} + {SMOOTHING} AS decimal(20)) * {SHARE_SCALE} div {smoothed_total}"
    )


def _find_overused_terms(shares: DataFrame, term_counts: TermCounts) -> DataFrame:
    language_counts = (
        term_counts.counts.groupBy(*SLOT_KEY)
        .agg(F.sum("count").alias("language_count"))
        .join(term_counts.terms(), SLOT_KEY)
    )
    return (
        shares.join(language_counts, SLOT_KEY)
        .withColumn("usual", _scaled_share("language_count", "language_uses"))
        .filter("share > usual")
        .selectExpr(
            *GROUP_KEY,
            "term AS item",
            "(share - usual) * (share - usual) div (share + usual) AS value",
        )
    )


def _compute_pairwise_divergences(shares: DataFrame, shards: DataFrame) -> DataFrame:
    """Compute the divergence between every pair of sources in a language, summed across vocabulary shards.

    Only slots that occur in a source are shuffled. The source's null-slot row is replicated to every shard and
    provides the default share for all other slots.
    """
    default_shares = (
        shares.filter("slot IS NULL")
        .drop("shard")
        .join(shards.select("lang", "shard", "size"), "lang", "left")
    )
    tiles = (
        default_shares.unionByName(
            shares.filter("slot IS NOT NULL"), allowMissingColumns=True
        )
        .withColumn("block", F.pmod(F.xxhash64("source"), F.col("n_blocks")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(
            "lang", "shard", "low", "high", "block", "source", "size", "slot", "share"
        )
    )
    divergences = (
        tiles.groupBy("lang", "shard", "low", "high")
        .applyInArrow(
            _compare_blocks, "lang string, one string, other string, value long"
        )
        .groupBy("lang", "one", "other")
        .agg(F.sum("value").alias("value"))
    )
    return divergences.selectExpr(
        "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
    )


def _compare_blocks(tile: pa.Table) -> pa.Table:
    """Compute one shard's partial divergences within a block of sources or between two blocks."""
    sources = tile.filter(tile["slot"].is_null()).sort_by("source")
    term_rows = tile.filter(tile["slot"].is_valid())
    shares = np.repeat(
        sources["share"].fill_null(0).to_numpy()[:, None],
        sources["size"][0].as_py() or 0,
        axis=1,
    )
    source_indices = pc.index_in(
        term_rows["source"], sources["source"].combine_chunks()
    )
    shares[source_indices.to_numpy(), term_rows["slot"].to_numpy()] = term_rows[
        "share"
    ].to_numpy()

    blocks = sources["block"].to_numpy()
    pair_mask = np.triu(
        (blocks[:, None] != blocks) | tile["low"][0].equals(tile["high"][0]), 1
    )
    divergences = [
        ((p - shares[mask]) ** 2 // (p + shares[mask])).sum(axis=1)
        for p, mask in zip(shares, pair_mask)
    ]
    left, right = (sources.take(indices) for indices in np.nonzero(pair_mask))
    return pa.table(
        [left["lang"], left["source"], right["source"], np.hstack(divergences)],
        ["lang", "one", "other", "value"],
    )


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*GROUP_KEY).orderBy(F.desc("value"), "item")
    )
    return df.select(
        *GROUP_KEY, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
