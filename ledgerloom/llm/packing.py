"""Best-fit packing of documents into training sequences, improved by a grouping genetic algorithm.

Documents are tokenised and split into pieces. Pieces that fill a sequence need no packing. The rest are distributed
round-robin by length into shards of bounded size, so every shard matches the corpus's length distribution. Each shard is
evolved on a ring of islands, one group per island, and a shuffle between epochs migrates each island's elite to the next.
Finally, the least-filled sequences, one per shard, are packed together without being split.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import sizes_to_offsets, ranges, iter_text_slices
from ledgerloom.llm.columns import get_shuffle_partitions
from ledgerloom.llm.genetic import Island
from ledgerloom.llm.tokens import ID_TYPE, broadcast_encoder
from ledgerloom.operators.running import with_running_aggregates
from ledgerloom.workspace import materialize, materialize_to_parquet

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
_INDIVIDUALS_SCHEMA = (
    "shard long, island int, lengths array<int>, bins array<int>, "
    "n_bins long, unevenness long, emptiest long, least_fill long"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings for the genetic algorithm. The search cost is linear in the number of pieces."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 2
    children_per_epoch: int = 24
    seed: int = 0


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenise documents and return one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document's tokens, so a null or empty text yields one piece of length 1. Only
    documents longer than ``capacity`` are split; the first piece holds the remainder and all others are full.
    ``ids`` holds little-endian unsigned 32-bit integers. Every row is processed regardless of its ``doc_id``, so
    duplicate documents yield duplicate pieces. Other columns are ignored, and empty input returns no pieces.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_slices(batch["text"]):
                token_ids, bounds = get_encoder().encode(texts)
                terminated_ids = np.insert(token_ids, bounds[1:], end_id)
                yield _build_piece_batch(
                    batch["doc_id"][offset : offset + len(texts)],
                    terminated_ids,
                    np.diff(bounds) + 1,
                    capacity,
                )
                offset += len(texts)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_index = ranges(np.zeros_like(n_pieces), n_pieces)
    end = doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
    start = np.maximum(end - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(end - start) * ID_TYPE.itemsize),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_index), buffers
            ).cast(pa.binary()),
        }
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns with those names.

    ``length`` must be between 1 and ``capacity``. Pieces are contiguous from offset 0, and no sequence exceeds
    ``capacity``. Duplicate rows are each packed. The plan is deterministic for the same input and partitioning.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    indexed = unassigned.select(
        F.monotonically_increasing_id().alias("item"), F.struct("*").alias("row")
    )
    indexed = materialize_to_parquet(indexed, "pieces")
    is_full = F.col("row.length") >= capacity
    full_pieces = indexed.filter(is_full).select(
        "row", F.col("item").alias("sequence_id"), F.lit(0).alias("offset")
    )
    short_pieces = indexed.filter(~is_full)
    plan = _build_packing_plan(
        short_pieces.select("item", F.col("row.length").cast("int").alias("length")),
        capacity,
        config,
    )
    return (
        short_pieces.join(plan, "item")
        .drop("item")
        .unionByName(full_pieces)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        )
    )
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _build_packing_plan(
    items: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` of each item. A sequence takes the id of its first item."""
    shard_count = max(1, -(-items.count() // config.shard_pieces))
    ranked = with_running_aggregates(items, [], ["length", "item"], place=("sum", "1"))
    shards = materialize(
        ranked.groupBy((F.col("place") % shard_count).alias("shard")).agg(
            F.sort_array(F.collect_list(F.struct("length", "item"))).alias("items")
        )
    )
    individuals = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.col("items.length").alias("lengths"),
    )
    # These rows are small but expensive to process, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = min(get_shuffle_partitions(items), shard_count * config.islands)
    for epoch in range(config.epochs):
        islands = individuals.repartition(n_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        individuals = islands.applyInArrow(
            _make_epoch_function(epoch, capacity, config), _INDIVIDUALS_SCHEMA
        )

    fittest = F.min(
        F.struct("n_bins", "unevenness", "bins", "emptiest", "least_fill")
    ).alias("fittest")
    best_packings = materialize(
        individuals.groupBy("shard").agg(fittest).select("shard", "fittest.*")
    )
    # Both sides grow with the number of pieces, so use sort-merge joins to prevent a broadcast.
    shard_plans = shards.join(best_packings.hint("merge"), "shard").join(
        _assign_merge_targets(best_packings, capacity, config).hint("merge"), "shard"
    )
    assignments = shard_plans.select(
        "shard", "emptiest", "home", F.inline(F.arrays_zip("items", "bins"))
    )
    original_bin = F.struct("shard", F.col("bins").cast("long").alias("bin"))
    sequence_key = F.when(F.col("bins") == F.col("emptiest"), F.col("home")).otherwise(
        original_bin
    )
    sequence_window = Window.partitionBy(sequence_key).orderBy("items.item")
    return assignments.select(
        "items.item",
        F.first("items.item").over(sequence_window).alias("sequence_id"),
        (F.sum("items.length").over(sequence_window) - F.col("items.length")).alias(
            "offset"
        ),
    )


def _assign_merge_targets(
    best_packings: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Assign each shard's least-filled bin a merge target, possibly itself. Bins are never split, so none is added."""

    def merge_bins(leftovers: pa.Table) -> pa.Table:
        leftovers = leftovers.sort_by("shard")
        island = Island(
            leftovers["least_fill"].to_numpy(),
            capacity,
            np.random.default_rng(config.seed),
        )
        population = island.founders(config.population)
        bins = island.evolve(population, config.population, config.children_per_epoch)[
            0
        ]
        _, first_indices, inverse = np.unique(
            bins, return_index=True, return_inverse=True
        )
        targets = (
            leftovers.select(["shard", "emptiest"])
            .rename_columns(["shard", "bin"])
            .take(first_indices[inverse])
        )
        return pa.table(
            {"shard": leftovers["shard"], "home": targets.to_struct_array()}
        )

    leftovers = best_packings.selectExpr(
        "shard", "emptiest", "least_fill", f"shard div {config.shard_pieces} AS pool"
    )
    return leftovers.groupBy("pool").applyInArrow(
        merge_bins, "shard long, home struct<shard: long, bin: long>"
    )


def _make_epoch_function(epoch: int, capacity: int, config: EvolutionConfig):
    def evolve_island(rows: pa.Table) -> pa.Table:
        shard_id = rows["shard"][0].as_py()
        island_id = rows["island"][0].as_py()
        lengths = rows["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, shard_id, island_id, epoch]),
        )
        if epoch:
            population = sorted(
                (bins.values.to_numpy() for bins in rows["bins"]),
                key=np.ndarray.tobytes,
            )
        else:
            population = island.founders(config.population)
        survivors = island.evolve(
            population, config.population, config.children_per_epoch
        )
        individuals = [*survivors, survivors[0]]
        target_islands = [island_id] * len(survivors) + [
            (island_id + 1) % config.islands
        ]
        n_bins, unevenness = zip(*map(island.cost, individuals))
        emptiest, least_fill = zip(*map(island.emptiest, individuals))
        return pa.table(
            {
                "shard": [shard_id] * len(individuals),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": [lengths] * len(individuals),
                "bins": [bins.astype(np.int32) for bins in individuals],
                "n_bins": n_bins,
                "unevenness": unevenness,
                "emptiest": emptiest,
                "least_fill": least_fill,
            }
        )

    return evolve_island
