"""A prefix trie over conversation turns, used to measure the savings from prefix sharing.

Each conversation is encoded as a *path* of 128-bit turn digests to avoid shuffling text. Paths are range-partitioned and
sorted, and each range builds a :class:`~ledgerloom.llm.forest.Forest`, which finalises all nodes except those on its two
boundary paths. The compressed remainders of ``fan_in`` adjacent ranges are then merged, level by level, until one is left.

Ranges are partitioned by path and id to handle skew: a first turn or a whole conversation shared by a third of the table
is spread over a third of the tasks. The number of steps does not depend on conversation length. Each path is a single
row, at 24 bytes per turn.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.columns import broadcast_if_small, coalesce_to_empty
from ledgerloom.llm.forest import (
    DIGEST_BYTES,
    AGGREGATE_FIELDS,
    Branch,
    Forest,
    node_id,
)
from ledgerloom.workspace import materialize_to_parquet

FAN_IN = 256
# Above this many range-boundary nodes, children are joined to them with a shuffle instead of a broadcast.
MAX_BROADCAST_NODES = 500_000

_ID_LIST_TYPE = pa.list_(pa.int64())
_NODE_INT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_ends",
    "n_children",
    "n_leaves",
    "saved_tokens",
)
_NODE_FIELDS = {"node_id": pa.binary(), "parent_id": pa.binary()} | dict.fromkeys(
    _NODE_INT_COLUMNS, pa.int64()
)
_BORDER_FIELDS = {
    "range": pa.int64(),
    "side": pa.int64(),
    "path": pa.binary(),
    "sizes": _ID_LIST_TYPE,
}
# Output schema of each level. Exactly one of the three fields is set in each row.
_LEVEL_SCHEMA = pa.schema(
    {
        "node": pa.struct(_NODE_FIELDS | {"was_open": pa.bool_()}),
        "ending": pa.struct({"node_id": pa.binary(), "conv_ids": _ID_LIST_TYPE}),
        "border": pa.struct(
            _BORDER_FIELDS
            | {
                "branches": pa.list_(
                    pa.struct(dict.fromkeys(AGGREGATE_FIELDS, pa.int64()))
                )
            }
        ),
    }
)
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A conversation trie. ``nodes`` has one row per distinct turn prefix, including the empty prefix at ``depth`` 0.

    A node's *members* are the conversations that start with its prefix. Besides ``node_id`` and ``parent_id`` it has:

    - ``conv_id``, its minimum member id, and ``parent_conv_id``, that of its parent (null for the root);
    - ``n_convs``, its member count, ``n_ends``, the number of members that end at the node, and ``n_children``;
    - totals over its subtree, including itself: ``n_leaves``, the leaf count, and ``saved_tokens``, the sum of each
      node's last turn size multiplied by its ``n_convs - 1``.

    ``endings`` lists the ``conv_ids`` that end at each ``node_id``, in ascending runs of bounded length.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the ascending, comma-separated ids that end at each node.

        Hashing is sequential, so the runs are serialised in parallel and then streamed through the hash in order.
        """
        runs = self.endings.select(
            "node_id",
            F.col("conv_ids")[0].alias("first"),
            F.array_join("conv_ids", ",").alias("listed"),
        )
        sorted_runs = runs.repartition("node_id").sortWithinPartitions(
            "node_id", "first"
        )
        digests = sorted_runs.mapInArrow(
            _digest_runs, "node_id binary, ends_sha256 string"
        )
        return self.nodes.join(digests, "node_id", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    fan_in: int = FAN_IN,
) -> PrefixTrie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``. Turns are compared by role and full text.

    ``conversations`` may supply additional ``conv_id`` values, which have no turns and end at the root. ``size`` is the
    cost of a turn, such as its token count, and must be the same for equal turns; it defaults to the number of code
    points in the text. ``fan_in`` does not affect the result.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls first, with ties broken by role and
    text; duplicate rows count as repeated turns. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    If there are no conversations, the trie has no nodes, not even a root.
    """
    if fan_in < 2:
        raise ValueError("At least two ranges must be merged at a time")
    paths = _build_paths(turns, conversations, size).repartitionByRange(
        "path", "conv_id"
    )
    sorted_paths = paths.sortWithinPartitions("path", "conv_id").withColumn(
        "range", F.spark_partition_id()
    )
    level = all_levels = materialize_to_parquet(
        sorted_paths.mapInArrow(_build_range_trie, from_arrow_schema(_LEVEL_SCHEMA)),
        "trie-ranges",
    )

    n_ranges = (level.agg(F.max("border.range")).first()[0] or 0) + 1
    while True:
        n_ranges = -(-n_ranges // fan_in)
        level = materialize_to_parquet(
            _merge_ranges(_select_part(level, "border"), fan_in, is_last=n_ranges == 1),
            "trie-borders",
        )
        all_levels = all_levels.union(level)
        if n_ranges == 1:
            return PrefixTrie(
                _fill_missing_parents(_select_part(all_levels, "node")),
                _select_part(all_levels, "ending"),
            )


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, size: Column | None
) -> DataFrame:
    """Return the ``path`` and turn ``sizes`` for each ``conv_id``.

    Text is only needed to order tied turns, which are detected in a separate pass over ``conv_id`` and ``turn``.
    """
    role = coalesce_to_empty("role")
    text = coalesce_to_empty("text")
    digest = F.substring(
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)),
        1,
        DIGEST_BYTES,
    )
    hashed_turns = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id"), "turn").alias("place"),
        F.struct(role.alias("role"), text.alias("text")).alias("said"),
        digest.alias("digest"),
        F.coalesce(F.length(text) if size is None else size, F.lit(0))
        .cast("long")
        .alias("size"),
    )
    duplicate_keys = materialize_to_parquet(
        hashed_turns.groupBy("place").count().where("count > 1"), "tied-turns"
    )
    tie_break = F.when(F.isnotnull("count"), F.col("said")).alias("said")
    steps = hashed_turns.join(duplicate_keys, "place", "left").select(
        "place.conv_id",
        F.struct("place.turn", tie_break, "digest", "size").alias("step"),
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(F.col("conv_id").cast("long")),
            allowMissingColumns=True,
        )
    grouped = (
        steps.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("by"))
    )
    path = F.unhex(F.array_join(F.transform("by.digest", F.hex), ""))
    return grouped.select(
        "conv_id", path.alias("path"), F.col("by.size").alias("sizes")
    )


def _build_range_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the partial trie for one partition's sorted paths, one batch at a time."""
    forest, range_id = Forest(), None
    for batch in batches:
        conv_ids, paths, sizes, range_ids = (
            batch[name].to_pylist() for name in ("conv_id", "path", "sizes", "range")
        )
        range_id = max(range_ids, default=range_id)
        terminal_branches = (
            Branch(path, turn_sizes, len(turn_sizes), conv_id, n_convs=1, n_ends=1)
            for conv_id, path, turn_sizes in zip(conv_ids, paths, sizes)
        )
        yield _to_level_batch("node", forest.extend(terminal_branches))
        path_groups = groupby(zip(paths, conv_ids), itemgetter(0))
        yield _to_level_batch(
            "ending",
            [
                (node_id(path), [conv_id for _, conv_id in group])
                for path, group in path_groups
            ],
        )
    yield _serialize_open_branches(forest, range_id)


def _merge_ranges(borders: DataFrame, fan_in: int, is_last: bool) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        forest = Forest()
        border_rows = group.sort_by(
            [("range", "ascending"), ("side", "ascending")]
        ).to_pylist()
        nodes = forest.extend(
            Branch(border["path"], border["sizes"], **aggregates, was_open=True)
            for border in border_rows
            for aggregates in border["branches"]
        )
        nodes += forest.close() if is_last else []
        return pa.Table.from_batches(
            [
                _to_level_batch("node", nodes),
                _serialize_open_branches(forest, border_rows[0]["merged"]),
            ]
        )

    grouped = borders.withColumn("merged", F.floor(F.col("range") / fan_in)).groupBy(
        "merged"
    )
    return grouped.applyInArrow(merge_group, from_arrow_schema(_LEVEL_SCHEMA))


def _serialize_open_branches(forest: Forest, range_id: int | None) -> pa.RecordBatch:
    """Serialise the open branches. Each border stores only its deepest path, since the others are prefixes of it."""
    borders = []
    for side, branches in enumerate(filter(None, forest.borders)):
        deepest = max(branches, key=lambda branch: branch.depth)
        aggregates = [
            tuple(getattr(branch, name) for name in AGGREGATE_FIELDS)
            for branch in branches
        ]
        borders.append((range_id, side, deepest.path, deepest.sizes, aggregates))
    return _to_level_batch("border", borders)


def _to_level_batch(field_name: str, rows: list) -> pa.RecordBatch:
    columns = (
        (
            pa.array(rows, field.type)
            if field.name == field_name
            else pa.nulls(len(rows), field.type)
        )
        for field in _LEVEL_SCHEMA
    )
    return pa.record_batch(list(columns), schema=_LEVEL_SCHEMA)


def _select_part(level: DataFrame, field_name: str) -> DataFrame:
    return level.where(F.isnotnull(field_name)).select(f"{field_name}.*")


def _fill_missing_parents(nodes: DataFrame) -> DataFrame:
    """Backfill ``parent_conv_id`` for nodes that were finalised while their parent was still open."""
    is_unresolved = F.isnull("parent_conv_id") & (F.col("depth") > 0)
    parents = nodes.where("was_open").selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    unresolved = nodes.where(is_unresolved).drop("parent_conv_id")
    resolved = unresolved.join(
        broadcast_if_small(parents, MAX_BROADCAST_NODES), "parent_id"
    )
    return nodes.where(~is_unresolved).unionByName(resolved).drop("was_open")


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(runs: Iterator[tuple[bytes, str]]) -> str:
        hasher = hashlib.sha256(next(runs)[1].encode())
        for _, joined_ids in runs:
            hasher.update(f",{joined_ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node_id"].to_pylist(), batch["listed"].to_pylist())
    )
    digests = (
        {"node_id": node_id, "ends_sha256": compute_digest(runs)}
        for node_id, runs in groupby(rows, itemgetter(0))
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk))
        for chunk in batched(digests, _DIGESTS_PER_BATCH)
    )
