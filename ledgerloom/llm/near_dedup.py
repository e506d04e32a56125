"""Near-duplicate detection using min-max hashing, with every edge verified against the full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. LSH banding assigns representatives to buckets. Each bucket picks the member with the most collisions as its pivot,
   and buckets with the same pivot are merged into a *cell*. Every candidate pair falls in at least one cell.
3. Each cell is split into blocks of bounded weight, with the pivot replicated to every block. A task compares a block
   exactly and emits one edge per document rather than all pairs. This resolves most cells, and in a very large
   near-duplicate group it resolves all documents similar to the pivot in linear time.
4. Prefix filtering finds the remaining cross-block candidates in a cell with no false negatives, and these are compared
   in block pairs. Only this step can be superlinear, and it is also distributed across tasks.

Text is tokenised on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hashes. Null texts and texts
without words have no shingles and never match; rows with a null ``doc_id`` never match either. Rows that share a
``doc_id`` are each compared by their own text. Other columns are not read, and empty input produces empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import iter_text_slices
from ledgerloom.llm.bloom import split_by_bloom_filter
from ledgerloom.llm.columns import checkpoint_and_coalesce, unique_column_name
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.shingles import (
    MinHashConfig,
    compute_band_buckets,
    cluster_similar_sets,
    compute_shingle_sets,
    compute_signatures,
)
from ledgerloom.operators.joins import join_per_key_aggregate
from ledgerloom.workspace import materialize, materialize_to_parquet

SHINGLES_PER_BLOCK = 1 << 19
# Fixed weight added to each document's shingle count, which also bounds the number of documents per block.
_DOCUMENT_OVERHEAD = 64
_VERSION_KEY = ["doc_id", "text_hash"]
_MEMBER_COLUMNS = ["set_no", "n_shingles"]


def find_near_duplicate_groups(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest reachable ``doc_id``) and ``kept``.

    Rows with a null ``doc_id`` have a null ``component_id`` and are kept. ``block_shingles`` bounds the work per
    comparison and does not affect the result.
    """
    component_id = F.coalesce("first.doc_id", "doc_id")
    rows = _with_group_representative(docs, config, block_shingles).withColumn(
        "component_id", component_id
    )
    return rows.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, breaking ties by text hash. Preserves all columns."""
    grouped = _with_group_representative(docs, config, block_shingles).filter(
        "first IS NOT NULL"
    )
    versions = grouped.groupBy(
        F.struct(*_VERSION_KEY).alias("version"), "first"
    ).count()
    duplicate_versions = materialize_to_parquet(
        versions.filter("version != first OR count > 1"), "unsettled-versions"
    )

    def filter_by_version(version_keys: DataFrame, how: str) -> DataFrame:
        version = version_keys["version"]
        join_condition = (docs["doc_id"] == version["doc_id"]) & (
            F.xxhash64(docs["text"]) == version["text_hash"]
        )
        return docs.join(version_keys.select(version), join_condition, how)

    unique_docs = filter_by_version(duplicate_versions, "left_anti")
    repeated_representatives = duplicate_versions.filter("version = first")
    if repeated_representatives.isEmpty():
        return unique_docs
    row_col = unique_column_name(docs, "row")
    exact_duplicates = (
        filter_by_version(repeated_representatives, "left_semi")
        .withColumn(row_col, F.struct("*"))
        .groupBy("doc_id", F.xxhash64("text"))
    )
    return unique_docs.union(
        exact_duplicates.agg(F.first(row_col).alias(row_col)).select(f"{row_col}.*")
    )


def _with_group_representative(
    docs: DataFrame, config: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Return each row's version key, ``n_shingles`` and, if eligible to match, its group representative ``first``."""
    sketches = _compute_sketches(docs, config)
    is_eligible = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    set_representative = F.min(F.struct(*_VERSION_KEY, "n_shingles", "buckets")).alias(
        "first"
    )
    distinct_sets = (
        sketches.filter(is_eligible)
        .groupBy("set_digest")
        .agg(set_representative)
        .select("set_digest", "first.*")
    )
    sets = checkpoint_and_coalesce(
        distinct_sets.withColumn("set_no", F.monotonically_increasing_id())
    )

    roots = _find_component_roots(docs, sets, config, block_shingles)
    grouped = sets.join(roots.toDF("set_no", "root"), "set_no", "left").withColumn(
        "root", F.coalesce("root", "set_no")
    )
    group_representatives = grouped.groupBy("root").agg(
        F.min(F.struct(*_VERSION_KEY)).alias("first")
    )
    by_set = join_per_key_aggregate(
        grouped.select("set_digest", "root"), group_representatives, ["root"], "inner"
    )
    rows = join_per_key_aggregate(sketches.drop("buckets"), by_set, ["set_digest"])
    return rows.select(
        *_VERSION_KEY, "n_shingles", F.when(is_eligible, F.col("first")).alias("first")
    )


def _versions(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )


def _compute_sketches(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each row's shingle count, shingle set digest and LSH bucket for every band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"]):
                sets = compute_shingle_sets(texts, config.shingle_words)
                buckets = compute_band_buckets(
                    compute_signatures(sets, config), config.band_rows
                )
                bucket_offsets = (
                    np.arange(len(sets) + 1, dtype=np.int32) * buckets.shape[1]
                )
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name][row_offset : row_offset + len(sets)]
                            for name in _VERSION_KEY
                        },
                        "n_shingles": [len(shingles) for shingles in sets],
                        "set_digest": [
                            xxhash.xxh3_128_digest(shingles.tobytes())
                            for shingles in sets
                        ],
                        "buckets": pa.ListArray.from_arrays(
                            bucket_offsets, buckets.ravel()
                        ),
                    }
                )
                row_offset += len(sets)

    schema = "doc_id long, text_hash long, n_shingles long, set_digest binary, buckets array<long>"
    return materialize_to_parquet(
        _versions(docs).mapInArrow(sketch_batches, schema), "sketches"
    )


def _find_component_roots(
    docs: DataFrame, sets: DataFrame, config: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Map each non-root ``set_no`` (``node``) to the smallest ``set_no`` in its connected component (``root``)."""
    cells = _merge_buckets_into_cells(
        sets.select(*_MEMBER_COLUMNS, F.explode("buckets").alias("bucket"))
    )
    cell_members = checkpoint_and_coalesce(
        _with_block_counts(cells, ["cell"], block_shingles)
    )
    texts = materialize(
        _fetch_candidate_texts(sets.join(cell_members, "set_no", "left_semi"), docs)
    )
    is_pivot = F.col("set_no") == F.col("cell")
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_block_id())
    )
    tiles = cell_members.select(
        "set_no",
        "cell",
        F.explode(block_ids).alias("tile"),
        F.col("set_no").alias("label"),
    )
    roots = connected_components(
        _compare_tiles(tiles.withColumn("leads", is_pivot), texts, config)
    )

    multi_block_members = cell_members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return roots
    prefix_buckets = checkpoint_and_coalesce(
        _build_prefix_filter_buckets(
            _with_component_labels(multi_block_members, roots), texts, config
        )
    )
    if prefix_buckets.isEmpty():
        return roots
    tiles = _build_block_pairs(
        _with_component_labels(_merge_buckets_into_cells(prefix_buckets), roots),
        block_shingles,
    )
    merged_roots = connected_components(_compare_tiles(tiles, texts, config))
    remapped_roots = join_per_key_aggregate(
        roots, merged_roots.toDF("root", "new_root"), ["root"]
    )
    return checkpoint_and_coalesce(
        merged_roots.union(
            remapped_roots.select("node", F.coalesce("new_root", "root"))
        )
    )


def _merge_buckets_into_cells(memberships: DataFrame) -> DataFrame:
    """Merge non-singleton buckets that share a pivot, using the pivot's ``set_no`` as the ``cell`` ID.

    A bucket's pivot is the member whose non-singleton buckets have the largest total size.
    """
    bucket_sizes = memberships.groupBy("bucket").count().filter("count > 1")
    candidates = checkpoint_and_coalesce(
        join_per_key_aggregate(memberships, bucket_sizes, ["bucket"], "inner")
        .groupBy(*_MEMBER_COLUMNS)
        .agg(
            F.sum("count").alias("popularity"),
            F.collect_list("bucket").alias("buckets"),
        )
    ).select(*_MEMBER_COLUMNS, "popularity", F.explode("buckets").alias("bucket"))
    pivots = candidates.groupBy("bucket").agg(
        F.max(F.struct("popularity", "set_no"))["set_no"].alias("cell")
    )
    return checkpoint_and_coalesce(
        join_per_key_aggregate(candidates, pivots, ["bucket"], "inner")
        .select("cell", *_MEMBER_COLUMNS)
        .distinct()
    )


def _with_block_counts(
    members: DataFrame, key: list[str], block_shingles: int
) -> DataFrame:
    total_weight = F.sum(F.col("n_shingles") + _DOCUMENT_OVERHEAD)
    n_blocks = F.least(F.ceil(total_weight / block_shingles), F.count("*"))
    return join_per_key_aggregate(
        members, members.groupBy(*key).agg(n_blocks.alias("blocks")), key, "inner"
    )


def _block_id() -> Column:
    return F.pmod(F.xxhash64("set_no"), F.col("blocks"))


def _fetch_candidate_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch candidate texts. Most documents are not candidates, so a Bloom filter prunes them before the shuffle."""
    members = checkpoint_and_coalesce(members.select("set_no", *_VERSION_KEY))
    candidates = split_by_bloom_filter(
        _versions(docs), ["doc_id"], members.select("doc_id")
    ).possible.join(members, _VERSION_KEY)
    return candidates.select("set_no", "text").dropDuplicates(["set_no"])


def _with_component_labels(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = members.join(roots, F.col("set_no") == F.col("node"), "left")
    return checkpoint_and_coalesce(
        joined.select(
            "cell", *_MEMBER_COLUMNS, F.coalesce("root", "set_no").alias("label")
        )
    )


def _compare_tiles(
    tiles: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return edges between the labels of similar members within each tile of a cell.

    Members flagged with ``leads`` are likely to match most others, so they are sorted first.
    """

    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("leads", "descending")])
        labels = tile["label"].to_numpy()
        sets = compute_shingle_sets(tile["text"].combine_chunks(), config.shingle_words)
        merged_labels = cluster_similar_sets(sets, labels, config.percent)
        return pa.table(
            {
                "node": labels[merged_labels != labels],
                "root": merged_labels[merged_labels != labels],
            }
        )

    tiles_with_text = tiles.join(texts, "set_no").select(
        "cell", "tile", "label", "leads", "text"
    )
    return tiles_with_text.groupBy("cell", "tile").applyInArrow(
        compute_tile_edges, "node long, root long"
    )


def _build_prefix_filter_buckets(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Build per-shingle buckets that cover every similar pair of members with different labels.

    With shingles sorted by ascending frequency, the first shingle shared by two similar sets must start a suffix long
    enough, in both sets, to reach the required overlap (Xiao et al., 2008). Heavily edited copies and documents that
    share only a passage have prefixes of unique shingles, so they are pruned here regardless of how many there are.
    """

    @F.arrow_udf("array<long>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(texts, config.shingle_words)
        return pa.array(
            [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
        )

    unresolved = (
        join_per_key_aggregate(
            members, _keys_with_multiple_labels(members, "cell"), ["cell"], "inner"
        )
        .drop("cell")
        .distinct()
    )
    sets = materialize(
        unresolved.join(texts, "set_no")
        .withColumn("shingles", extract_shingles("text"))
        .drop("text")
    )
    postings = sets.select(
        *_MEMBER_COLUMNS, "label", F.explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("set_no").orderBy("count", "shingle")
    size = F.col("n_shingles")
    suffix_length = F.col("behind")
    threshold_pct = config.percent
    prefixes = checkpoint_and_coalesce(
        join_per_key_aggregate(
            postings, postings.groupBy("shingle").count(), ["shingle"], "inner"
        )
        .withColumn("behind", size + 1 - F.row_number().over(frequency_window))
        .filter((F.col("count") > 1) & (100 * suffix_length >= threshold_pct * size))
    )
    min_sizes = prefixes.groupBy("shingle").agg(F.min(size).alias("smallest"))
    meets_overlap_bound = (100 + threshold_pct) * suffix_length >= threshold_pct * (
        size + F.col("smallest")
    )
    candidates = checkpoint_and_coalesce(
        join_per_key_aggregate(prefixes, min_sizes, ["shingle"], "inner").filter(
            meets_overlap_bound
        )
    )
    cross_label_candidates = join_per_key_aggregate(
        candidates,
        _keys_with_multiple_labels(candidates, "shingle"),
        ["shingle"],
        "inner",
    )
    return cross_label_candidates.select(
        *_MEMBER_COLUMNS, F.col("shingle").alias("bucket")
    )


def _keys_with_multiple_labels(members: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that have more than one distinct label."""
    return (
        members.groupBy(key)
        .agg((F.min("label") < F.max("label")).alias("mixed"))
        .filter("mixed")
        .select(key)
    )


def _build_block_pairs(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles (block pairs) that cover every pair of members in a cell, unless both have its most common label.

    Members with that label (``leads``) are blocked separately from the rest, so comparing a few outliers against a
    large resolved component takes only one pass over that component.
    """
    label_counts = members.groupBy("cell", "label").count()
    dominant_labels = label_counts.groupBy("cell").agg(
        F.max(F.struct("count", "label"))["label"].alias("commonest")
    )
    flagged_members = join_per_key_aggregate(
        members, dominant_labels, ["cell"]
    ).withColumn("leads", F.col("label") == F.col("commonest"))
    # Block IDs count down from -1 for the most common label, and up from 0 for the rest.
    block_id = F.when(F.col("leads"), -1 - _block_id()).otherwise(_block_id())
    block_members = checkpoint_and_coalesce(
        _with_block_counts(
            flagged_members, ["cell", "leads"], block_shingles
        ).withColumn("block", block_id)
    )
    block_ranges = (
        block_members.groupBy("cell")
        .agg(F.min("block").alias("first"), F.max("block").alias("last"))
        .filter("last >= 0")
    )
    paired_block_ids = F.sequence(
        F.when(F.col("leads"), 0).otherwise(F.col("first")), F.col("last")
    )
    block_pairs = join_per_key_aggregate(
        block_members, block_ranges, ["cell"], "inner"
    ).withColumn("partner", F.explode(paired_block_ids))
    return block_pairs.withColumn("tile", F.sort_array(F.array("block", "partner")))
