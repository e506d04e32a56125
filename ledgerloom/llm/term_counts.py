"""Exact counts of each language's frequent terms per source, in two passes over the texts.

1. The first pass computes each term's document frequency, which determines each language's vocabulary.
2. The vocabulary is split into shards, and a task builds a minimal perfect hash for each.
3. The second pass looks terms up in the broadcast hashes and accumulates their counts in a dense array of slots per
   language and source. Slot numbers are shuffled instead of terms, and rare terms are not shuffled at all.

A vocabulary grows with its corpus, so only its most frequent terms, up to ``MemoryBudget.broadcast_bytes``, are
broadcast. The rest are mapped to slots by a join. The counts do not depend on the broadcast limit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    TokenizedTexts,
    broadcast_with_worker_cache,
    split_words,
    iter_text_slices,
)
from ledgerloom.llm.perfect_hash import NOT_FOUND, PerfectHash, Shard, build_shard
from ledgerloom.operators.joins import join_per_key_aggregate
from ledgerloom.workspace import materialize_to_parquet

GROUP_KEY = ["lang", "source"]
SLOT_KEY = ["lang", "shard", "slot"]

# Maps A-Z to a-z, and every non-letter ASCII character to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()
# Memory overhead per term: its offset, pilot and counter.
_SLOT_BYTES = 16
_TERM_COUNTS_SCHEMA = (
    "lang string, source string, shard long, slot long, term string, count long"
)


@dataclass(frozen=True)
class MemoryBudget:
    """Limits on the broadcast size, the shard size, and the number of counters a task buffers before flushing."""

    broadcast_bytes: int = 32 << 20
    shard_bytes: int = 128 << 10
    counters: int = 8 << 20


class TermCounts(NamedTuple):
    """Vocabulary shards and their per-slot term counts.

    ``shards`` has one row per ``lang`` and ``shard``, with its ``terms`` in slot order and their number, ``size``.
    ``counts`` has the ``count`` of each ``shard`` and ``slot`` that occurs in a ``lang`` and ``source``. Every such
    group, even one without terms, also has a placeholder row with a null slot and a count of 0.
    """

    shards: DataFrame
    counts: DataFrame

    def terms(self) -> DataFrame:
        """Return the ``term`` in each slot."""
        return _explode_shard_terms(self.shards)


def count_terms(
    docs: DataFrame, min_documents: int, budget: MemoryBudget = MemoryBudget()
) -> TermCounts:
    """Count, per ``lang`` and ``source``, the terms that occur in at least ``min_documents`` rows of that language.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A null ``text``, ``lang`` or
    ``source`` is treated as an empty string. Rows are not deduplicated.
    """
    texts = docs.select(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in [*GROUP_KEY, "text"]
        )
    )
    vocabulary = materialize_to_parquet(
        _find_frequent_terms(texts, min_documents), "vocabulary"
    )
    cutoff_tier = _highest_non_broadcast_tier(vocabulary, budget.broadcast_bytes)
    is_broadcast = F.lit(True) if cutoff_tier is None else F.col("tier") > cutoff_tier
    shards = materialize_to_parquet(
        _build_shards(
            vocabulary.withColumn("is_broadcast", is_broadcast), budget.shard_bytes
        ),
        "term-shards",
    )

    partial_counts = _count_terms_by_slot(
        texts, shards.filter("is_broadcast"), cutoff_tier is not None, budget.counters
    )
    counts = materialize_to_parquet(
        partial_counts.groupBy(*GROUP_KEY, "shard", "slot", "term").agg(
            F.sum("count").alias("count")
        ),
        "term-counts",
    )
    slot_counts = counts.filter("term IS NULL").drop("term")
    if cutoff_tier is None:
        return TermCounts(shards, slot_counts)
    rare_counts = counts.drop("shard", "slot").join(
        _explode_shard_terms(shards.filter("NOT is_broadcast")), ["lang", "term"]
    )
    return TermCounts(
        shards,
        slot_counts.unionByName(
            materialize_to_parquet(rare_counts.drop("term"), "rare-term-counts")
        ),
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts. Bytewise normalization is safe because non-ASCII characters contain no ASCII bytes."""
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    buffers = [
        None,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_NORMALIZATION_TABLE)),
    ]
    return split_words(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )


def _iter_terms_by_group(
    batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[tuple[str, ...], TokenizedTexts]]:
    """Group each batch by ``key_cols`` and yield tokenized slices of its texts with their group key."""
    for batch in batches:
        indexed = pa.table(
            {
                **{name: batch[name] for name in key_cols},
                "row": np.arange(batch.num_rows),
            }
        )
        groups = indexed.group_by(key_cols, use_threads=False).aggregate(
            [("row", "list")]
        )
        for group, rows in zip(
            zip(*(groups[name].to_pylist() for name in key_cols)), groups["row_list"]
        ):
            yield from (
                (group, split_terms(texts))
                for texts in iter_text_slices(batch["text"].take(rows.values))
            )


def _find_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return each language's terms found in at least ``min_documents`` documents. ``tier`` is floor(log2) of that count."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang,), (codes, terms, offsets) in _iter_terms_by_group(batches, ["lang"]):
            doc_term_keys = np.sort(
                np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) * len(terms)
                + codes
            )
            distinct_keys = doc_term_keys[np.diff(doc_term_keys, prepend=-1) != 0]
            doc_freqs = np.bincount(distinct_keys % max(len(terms), 1))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(terms)),
                    "term": terms,
                    "documents": doc_freqs,
                }
            )

    return (
        texts.select("lang", "text")
        .mapInArrow(count_documents, "lang string, term string, documents long")
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"))
        .filter(F.col("documents") >= min_documents)
        .select("lang", "term", F.floor(F.log2("documents")).alias("tier"))
    )


def _total_bytes() -> Column:
    return F.sum(F.octet_length("lang") + F.octet_length("term") + _SLOT_BYTES)


def _highest_non_broadcast_tier(
    vocabulary: DataFrame, broadcast_bytes: int
) -> int | None:
    """Return the first tier to exceed the broadcast budget when filling it from the highest down, or None if all fit.

    At most 63 tiers are collected to the driver.
    """
    for tier, size in sorted(
        vocabulary.groupBy("tier").agg(_total_bytes()).collect(), reverse=True
    ):
        broadcast_bytes -= size
        if broadcast_bytes < 0:
            return tier
    return None


def _build_shards(vocabulary: DataFrame, shard_bytes: int) -> DataFrame:
    """Build each language's perfect hash shards. Broadcast shards are numbered up from 0, the others down from -1."""

    def hash_shard(terms: pa.Table) -> pa.Table:
        keys, pilots = build_shard(terms["term"].combine_chunks().sort())
        metadata = {
            name: terms[name][:1]
            for name in ("lang", "shard", "n_shards", "is_broadcast")
        }
        terms_by_slot = pa.ListArray.from_arrays([0, len(keys)], keys)
        return pa.table(
            metadata | {"size": [len(keys)], "terms": terms_by_slot, "pilots": [pilots]}
        )

    join_keys = ["lang", "is_broadcast"]
    shard_counts = vocabulary.groupBy(*join_keys).agg(
        F.ceil(_total_bytes() / shard_bytes).alias("n_shards")
    )
    shard_idx = F.pmod(F.xxhash64("term"), F.col("n_shards"))
    schema = "lang string, shard long, n_shards long, is_broadcast boolean, size long, terms array<string>"
    return (
        join_per_key_aggregate(vocabulary, shard_counts, join_keys, "inner")
        .withColumn(
            "shard", F.when(F.col("is_broadcast"), shard_idx).otherwise(-1 - shard_idx)
        )
        .groupBy("lang", "shard")
        .applyInArrow(hash_shard, f"{schema}, pilots array<int>")
    )


def _explode_shard_terms(shards: DataFrame) -> DataFrame:
    return shards.select("lang", "shard", F.posexplode("terms").alias("slot", "term"))


def _build_hashes_by_language(shards: pa.Table) -> dict[str, PerfectHash]:
    shards_by_lang: dict[tuple[str, int], dict[int, Shard]] = {}
    metadata_rows = shards.select(["lang", "n_shards", "shard"]).to_pylist()
    for metadata, terms, pilots in zip(
        metadata_rows, shards["terms"], shards["pilots"]
    ):
        shard = Shard(terms.values, pilots.values.to_numpy())
        shards_by_lang.setdefault((metadata["lang"], metadata["n_shards"]), {})[
            metadata["shard"]
        ] = shard
    return {
        lang: PerfectHash(shards_by_id, n_shards)
        for (lang, n_shards), shards_by_id in shards_by_lang.items()
    }


def _count_terms_by_slot(
    texts: DataFrame,
    broadcast_shards: DataFrame,
    report_misses: bool,
    max_counters: int,
) -> DataFrame:
    """Return per-task partial counts by slot and, with ``report_misses``, by ``term`` for terms not in these shards."""
    shard_table = broadcast_shards.toArrow()
    get_hashes = broadcast_with_worker_cache(
        texts.sparkSession, lambda: _build_hashes_by_language(shard_table)
    )

    def flush_counters(
        counters: dict[tuple[str, ...], np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        while counters:
            (lang, source), counts = counters.popitem()
            yield _build_term_count_batch(lang, source, np.zeros(1, np.int64))
            if len(nonzero_slots := np.flatnonzero(counts)):
                shard, slot = get_hashes()[lang].split(nonzero_slots)
                yield _build_term_count_batch(
                    lang, source, counts[nonzero_slots], shard=shard, slot=slot
                )

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, n_buffered = {}, 0
        for (lang, source), (codes, terms, _) in _iter_terms_by_group(
            batches, GROUP_KEY
        ):
            perfect_hash = get_hashes().get(lang, ())
            if (lang, source) not in counters:
                if n_buffered >= max_counters:
                    yield from flush_counters(counters)
                    n_buffered = 0
                counters[lang, source] = np.zeros(len(perfect_hash), np.int64)
                n_buffered += len(perfect_hash) + 1
            slots = (
                perfect_hash.find(terms)
                if perfect_hash
                else np.full(len(terms), NOT_FOUND)
            )
            term_freqs = np.bincount(codes)
            is_hit = slots != NOT_FOUND
            counters[lang, source][slots[is_hit]] += term_freqs[is_hit]
            if report_misses:
                yield _build_term_count_batch(
                    lang, source, term_freqs[~is_hit], term=terms.filter(~is_hit)
                )
        yield from flush_counters(counters)

    return texts.mapInArrow(count_slots, _TERM_COUNTS_SCHEMA)


def _build_term_count_batch(
    lang: str, source: str, counts: np.ndarray, **key_columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    n_rows = len(counts)
    group_columns = {
        "lang": pa.repeat(lang, n_rows),
        "source": pa.repeat(source, n_rows),
    }
    null_columns = {
        "shard": pa.nulls(n_rows, "int64"),
        "slot": pa.nulls(n_rows, "int64"),
        "term": pa.nulls(n_rows, "string"),
    }
    return pa.record_batch(
        group_columns | null_columns | key_columns | {"count": counts}
    )
