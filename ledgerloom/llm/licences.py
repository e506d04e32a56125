"""Licence detection by canonical digest lookup, using only built-in Spark functions.

Documents and known licence texts are both normalised with :mod:`~ledgerloom.llm.canonical_text`, and each document's
full-text digest is hash-joined to the licence digests. A licence may also appear as consecutive lines within a longer
document. To detect this, the prefix starting at each line is joined to the licence prefixes. For each prefix match, the
lines from that position up to the licence's length are hashed and looked up as well.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.canonical_text import with_canonical_lines
from ledgerloom.llm.known_licences import (
    CATEGORIES,
    PROPRIETARY,
    RESTRICTED,
    iter_known_digests,
    iter_known_texts,
)
from ledgerloom.operators.joins import join_per_key_aggregate
from ledgerloom.sources.tables import create_report_df
from ledgerloom.workspace import materialize_to_parquet

PREFIX_CHARS = 16
# Larger catalogues have their prefixes broadcast in chunks of about this size, with one scan per chunk.
MAX_BROADCAST_OPENINGS = 1_000_000

_CATALOGUE_SCHEMA = (
    "licence string, category string, opening string, n_bytes int, unit_digest string"
)
_TEXT_KEY = ["digest", "text_hash"]


def compute_licence_digests(licence_texts: DataFrame) -> DataFrame:
    """Build catalogue rows (canonical prefix, byte length, SHA-256) from ``licence``, ``category`` and ``text``."""
    normalized = with_canonical_lines(
        licence_texts.select("licence", "category", "text").filter(
            "licence IS NOT NULL"
        )
    )
    full_text = F.array_join("lines", "")
    return normalized.filter(F.size("lines") > 0).select(
        "licence",
        "category",
        F.substring(full_text, 1, PREFIX_CHARS).alias("opening"),
        F.octet_length(full_text).alias("n_bytes"),
        F.sha2(full_text, 256).alias("unit_digest"),
    )


def load_built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Load the built-in licence catalogue. To extend it, union it with :func:`compute_licence_digests` output."""
    licence_texts = create_report_df(
        spark, iter_known_texts(), "licence string, category string, text string"
    )
    return compute_licence_digests(licence_texts).union(
        create_report_df(spark, iter_known_digests(), _CATALOGUE_SCHEMA)
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Detect licences anywhere in each row's ``text``.

    Returns ``doc_id``; ``digest``, the SHA-256 of the canonical text; ``whole_text_licence``, set if the full text is
    a known licence; the sorted ``licences`` found; their most restrictive ``category``; and ``matches``, each with its
    zero-based start ``line``. If the full text is a known licence, notices embedded in it are not added to
    ``licences``. A text that reserves all rights and matches no known licence is classified as proprietary.

    Null and empty texts get the digest of the empty string and no licences. A text catalogued under two licences
    matches both. Duplicate rows are preserved, and empty input produces empty output. Other columns are not read.
    """
    known = materialize_to_parquet(
        (
            load_built_in_catalogue(docs.sparkSession)
            if catalogue is None
            else catalogue
        ).distinct(),
        "catalogue",
    )
    candidates = materialize_to_parquet(
        _compute_candidate_digests(docs, known), "licence-units"
    )
    match = F.struct(
        "line",
        "licence",
        "category",
        (F.col("unit_digest") == F.col("digest")).alias("is_whole_text"),
    )
    matches_by_text = (
        candidates.join(known, "unit_digest")
        .groupBy(*_TEXT_KEY)
        .agg(F.sort_array(F.collect_set(match)).alias("matches"))
    )
    rows = join_per_key_aggregate(
        candidates.filter("is_row"), matches_by_text, _TEXT_KEY
    ).withColumn("matches", F.coalesce("matches", F.array()))

    full_text_matches = F.filter("matches", lambda x: x["is_whole_text"])
    effective_matches = F.when(
        F.size(full_text_matches) > 0, full_text_matches
    ).otherwise(F.col("matches"))
    ranked_categories = F.transform(
        effective_matches["category"],
        lambda name: F.struct(
            F.array_position(F.lit(list(CATEGORIES)), name), name.alias("name")
        ),
    )
    is_proprietary = F.col("reserves_rights") & (F.size("matches") == 0)
    licences = F.when(is_proprietary, F.lit([PROPRIETARY])).otherwise(
        F.array_distinct(effective_matches["licence"])
    )
    return rows.select(
        "doc_id",
        "digest",
        F.array_min(full_text_matches["licence"]).alias("whole_text_licence"),
        F.sort_array(licences).alias("licences"),
        F.when(is_proprietary, RESTRICTED)
        .otherwise(F.array_max(ranked_categories)["name"])
        .alias("category"),
        "matches",
    )


def _compute_candidate_digests(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Compute ``unit_digest`` for each row's full text and each line span that starts with a known licence prefix."""
    catalogue_size, prefix_length = known.agg(
        F.count("*"), F.coalesce(F.min(F.length("opening")), F.lit(1))
    ).first()
    known_prefixes = known.select(
        F.substring("opening", 1, prefix_length).alias("opening"), "n_bytes"
    ).distinct()
    n_chunks = catalogue_size // MAX_BROADCAST_OPENINGS + 1

    texts = with_canonical_lines(docs.select("doc_id", "text")).withColumns(
        {
            "digest": F.sha2(F.array_join("lines", ""), 256),
            "text_hash": F.xxhash64("text"),
        }
    )
    # Start position 0 represents the full text. Lines are non-empty, so an n-character prefix spans at most n lines.
    starts = texts.withColumn(
        "start", F.explode_outer(F.sequence(F.lit(0), F.size("lines")))
    )
    is_full_text = F.col("start") == 0
    prefix = F.expr(
        f"left(array_join(slice(lines, start, {prefix_length}), ''), {prefix_length})"
    )
    line_number = F.get("line_numbers", F.greatest(F.col("start") - 1, F.lit(0)))
    line_prefixes = starts.withColumns(
        {
            "is_row": is_full_text,
            "line": line_number,
            "opening": F.when(~is_full_text, prefix),
        }
    )

    def scan_chunk(chunk_id: int) -> DataFrame:
        chunk_prefixes = F.broadcast(
            known_prefixes.filter(
                F.pmod(F.xxhash64("opening", "n_bytes"), F.lit(n_chunks)) == chunk_id
            )
        )
        candidates = line_prefixes.join(chunk_prefixes, "opening", "left").filter(
            F.isnotnull("n_bytes") | (is_full_text & F.lit(chunk_id == 0))
        )
        spans = candidates.withColumn("run", F.slice("lines", "start", "n_bytes"))
        unit_digest = F.when(is_full_text, F.col("digest")).otherwise(
            _digest_leading_lines("run", "n_bytes")
        )
        return spans.select(
            "doc_id",
            *_TEXT_KEY,
            "reserves_rights",
            "is_row",
            "line",
            unit_digest.alias("unit_digest"),
        )

    return reduce(DataFrame.union, map(scan_chunk, range(n_chunks)))


def _digest_leading_lines(lines: str, n_bytes: str) -> Column:
    """Return the SHA-256 of the fewest leading ``lines`` that total at least ``n_bytes``, or of all if too short."""
    next_acc = (
        "named_struct('n', taken.n + 1, 'bytes', taken.bytes + octet_length(line))"
    )
    merge_expr = f"(taken, line) -> IF(taken.bytes < {n_bytes}, {next_acc}, taken)"
    line_count = f"aggregate({lines}, named_struct('n', 0, 'bytes', 0), {merge_expr}).n"
    return F.expr(f"sha2(array_join(slice({lines}, 1, {line_count}), ''), 256)")
