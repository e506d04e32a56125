"""Distributed lists of partial inner products, computed on demand and never materialized.

Vector dimensions are split round-robin into ``lists`` subspaces. For each query, each subspace defines a list: every
row with its partial inner product over those dimensions. A score is the sum of a row's entries across all lists.
Queries and rows are packed into blocks, and a *tile* pairs a query block with a row block in one subspace. A task
recomputes a tile's entries for each operation and emits only the few that the operation needs.
"""

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.batches import ranges
from ledgerloom.workspace import materialize_to_parquet

_BLOCK_PAIR_KEY = ["query_block", "row_block"]
_TILE_KEY = [*_BLOCK_PAIR_KEY, "list"]
_ENTRIES_SCHEMA = "query long, row long, vec_id long, list long, partial long"
# A cell is the flattened index of a (query, row) pair within its block pair.
_PACKED_ENTRIES_SCHEMA = "query_block long, row_block long, list long, cells array<long>, partials array<long>"
_SCORES_SCHEMA = "query long, vec_id long, score long"
_BLOCKS_SCHEMA = "is_query boolean, block long, list long, keys array<long>, vec_ids array<long>, matrix binary"
_QUERY_BATCH_SIZE = 128
_ENTRY_BATCH_SIZE = 4096
# Every integer below this is exactly representable as a double.
_MAX_EXACT_DOUBLE_INT = 2**53


@dataclass(frozen=True)
class TilingConfig:
    """Number of lists and target block sizes. More lists give narrower tiles but looser thresholds."""

    lists: int = 2
    queries: int = 4096
    rows: int = 8192


class ScoreLists:
    """Partial score lists of ``queries`` (``query``, ``vector``) against ``rows`` (``row``, ``vec_id``, ``vector``).

    Both inputs must be materialized and unique on their first column. *Scores* have ``query``, ``vec_id`` and
    ``score``. *Thresholds* have one row per ``query`` and ``list``. To tie or beat the ``cutoff``, a row must meet the
    threshold in at least one list: ``to_tie`` if its ``vec_id`` is at most ``last_id``, otherwise ``to_beat``.
    """

    def __init__(self, queries: DataFrame, rows: DataFrame, tiling: TilingConfig):
        self.n_lists = tiling.lists
        self._query_blocks = max(math.ceil(queries.count() / tiling.queries), 1)
        self._row_blocks = max(math.ceil(rows.count() / tiling.rows), 1)
        query_vectors = queries.select(
            F.lit(True), self._query_block(), "query", "query", "vector"
        )
        row_vectors = rows.select(
            F.lit(False), self._row_block(), "row", "vec_id", "vector"
        )
        vectors = query_vectors.toDF(
            "is_query", "block", "key", "vec_id", "vector"
        ).union(row_vectors)
        packed = vectors.groupBy("is_query", "block").applyInArrow(
            lambda block: _pack_block(block, tiling.lists), _BLOCKS_SCHEMA
        )

        paired_blocks_sql = (
            f"sequence(0L, IF(is_query, {self._row_blocks}, {self._query_blocks}) - 1)"
        )
        self._tiles = (
            materialize_to_parquet(packed, "vector-blocks")
            .selectExpr("*", f"explode({paired_blocks_sql}) AS other")
            .selectExpr(
                "*",
                "IF(is_query, block, other) AS query_block",
                "IF(is_query, other, block) AS row_block",
            )
        )

    def local_best(self, depth: int) -> DataFrame:
        """Return each tile's top ``depth`` rows by ``partial`` per ``query`` and ``list``, with ties broken by ``vec_id``."""
        tile_fn = _make_tile_function(_Tiles.best, _ENTRIES_SCHEMA)
        return self._tiles.groupBy(*_TILE_KEY).applyInArrow(
            lambda blocks: tile_fn(blocks, depth), _ENTRIES_SCHEMA
        )

    def scored(self, pairs: DataFrame) -> DataFrame:
        """Compute the scores of the given (``query``, ``row``) pairs."""
        pairs_with_blocks = pairs.select(
            self._query_block(), self._row_block(), "query", "row"
        )
        return self._ask(_BLOCK_PAIR_KEY, pairs_with_blocks, _Tiles.scored)

    def reaching(self, thresholds: DataFrame) -> DataFrame:
        """Return all entries that meet their threshold, packed into a few rows per tile."""
        return self._ask(
            _TILE_KEY,
            self._to_every_tile(thresholds),
            _Tiles.reaching,
            _PACKED_ENTRIES_SCHEMA,
        )

    def fully_seen(self, entries: DataFrame) -> DataFrame:
        """Return the scores of the rows that appear in ``entries`` for every list."""
        return self._ask(_BLOCK_PAIR_KEY, entries, _Tiles.fully_seen)

    def resolved(self, entries: DataFrame, thresholds: DataFrame) -> DataFrame:
        """Return the scores that meet the cutoff among the rows that appear in ``entries``."""
        inputs = entries.unionByName(
            self._to_every_tile(thresholds), allowMissingColumns=True
        )
        return self._ask(_BLOCK_PAIR_KEY, inputs, _Tiles.resolved)

    def _ask(
        self,
        key_cols: list[str],
        inputs: DataFrame,
        operation: Callable,
        schema: str = _SCORES_SCHEMA,
    ) -> DataFrame:
        return (
            self._tiles.groupBy(*key_cols)
            .cogroup(inputs.groupBy(*key_cols))
            .applyInArrow(_make_tile_function(operation, schema), schema)
        )

    def _to_every_tile(self, thresholds: DataFrame) -> DataFrame:
        sorted_thresholds = F.sort_array(
            F.collect_list(F.struct("query", "last_id", "cutoff", "to_tie", "to_beat"))
        )
        by_block = thresholds.groupBy(self._query_block(), "list").agg(
            sorted_thresholds.alias("thresholds")
        )
        return by_block.withColumn(
            "row_block", F.explode(F.expr(f"sequence(0L, {self._row_blocks - 1})"))
        )

    def _query_block(self) -> Column:
        return F.pmod(F.xxhash64("query"), F.lit(self._query_blocks)).alias(
            "query_block"
        )

    def _row_block(self) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(self._row_blocks)).alias("row_block")


def _pack_block(block: pa.Table, n_lists: int) -> pa.Table:
    """Pack a block into one row of subvectors per list: sorted by ``vec_id``, zero-padded, in the narrowest dtype."""
    block = block.sort_by([("vec_id", "ascending"), ("key", "ascending")])
    vectors = block["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    min_dtype = np.min_scalar_type(
        min(int(components.min(initial=0)), ~int(components.max(initial=0)))
    )
    matrix = np.zeros((len(vectors), sizes.max()), min_dtype)
    matrix.flat[ranges(np.arange(len(vectors)) * matrix.shape[1], sizes)] = components

    def serialize_subvectors(list_idx: int) -> bytes:
        np.save(buffer := io.BytesIO(), matrix[:, list_idx::n_lists])
        return buffer.getvalue()

    return pa.table(
        {
            **{
                name: pa.repeat(block[name][0], n_lists)
                for name in ("is_query", "block")
            },
            "list": np.arange(n_lists),
            "keys": [block["key"].to_numpy()] * n_lists,
            "vec_ids": [block["vec_id"].to_numpy()] * n_lists,
            "matrix": [serialize_subvectors(list_idx) for list_idx in range(n_lists)],
        }
    )


def _make_tile_function(
    operation: Callable[..., Iterator[list]], schema: str
) -> Callable[..., pa.Table]:
    """Wrap ``operation`` in a function of tile blocks and one argument that collects its output into an Arrow table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_operation(blocks: pa.Table, argument: pa.Table) -> pa.Table:
        batches = (
            operation(_Tiles(blocks), argument)
            if len(blocks["is_query"].unique()) == 2
            else ()
        )
        return pa.Table.from_batches(
            [pa.record_batch(columns, schema=arrow_schema) for columns in batches],
            arrow_schema,
        )

    return apply_operation


class _Tiles:
    """The tiles of one query block and one row block, for either a single list or all lists.

    In these methods, ``query_idx`` and ``row_idx`` are positions within their blocks.
    """

    def __init__(self, blocks: pa.Table):
        blocks = blocks.sort_by([("list", "ascending"), ("is_query", "ascending")])
        self._place = {name: blocks[name][0].as_py() for name in _TILE_KEY}
        self._row_keys, self._query_keys = (
            keys.values.to_numpy() for keys in blocks["keys"][:2]
        )
        self._vec_ids = blocks["vec_ids"][0].values.to_numpy()
        matrices = [
            np.load(io.BytesIO(serialized.as_py())) for serialized in blocks["matrix"]
        ]
        max_abs = max(
            max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
            for matrix in matrices
        )
        fits_doubles = (
            max_abs**2 * sum(matrix.shape[1] for matrix in matrices[::2])
            < _MAX_EXACT_DOUBLE_INT
        )
        self._product_type, self._sum_type = (
            (float, np.int64) if fits_doubles else (object, object)
        )
        self._parts = [
            (queries[:, : rows.shape[1]], rows[:, : queries.shape[1]])
            for rows, queries in batched(matrices, 2)
        ]

    def best(self, depth: int) -> Iterator[list]:
        kth = max(len(self._row_keys) - depth, 0)
        for start, partials in self._strips():
            query_idx, row_idx = np.nonzero(
                partials >= np.partition(partials, kth)[:, kth, None]
            )
            order = np.lexsort((row_idx, ~partials[query_idx, row_idx], query_idx))
            top_idx = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < depth
            ]
            query_idx = query_idx[top_idx]
            row_idx = row_idx[top_idx]
            id_columns = (
                self._query_keys[start + query_idx],
                self._row_keys[row_idx],
                self._vec_ids[row_idx],
            )
            yield [
                *id_columns,
                np.full(len(row_idx), self._place["list"]),
                partials[query_idx, row_idx],
            ]

    def scored(self, pairs: pa.Table) -> Iterator[list]:
        key_order = np.argsort(self._row_keys)
        query_idx = np.searchsorted(self._query_keys, pairs["query"].to_numpy())
        row_idx = key_order[
            np.searchsorted(self._row_keys, pairs["row"].to_numpy(), sorter=key_order)
        ]
        yield self._scores(
            query_idx,
            row_idx,
            sum(
                self._fetch(list_idx, query_idx, row_idx)
                for list_idx in range(len(self._parts))
            ),
        )

    def reaching(self, thresholds: pa.Table) -> Iterator[list]:
        last_id, to_tie, to_beat = (
            _threshold_matrix(thresholds, name)[0]
            for name in ("last_id", "to_tie", "to_beat")
        )
        for start, partials in self._strips():
            batch_query_idx, row_idx = np.nonzero(
                partials >= to_tie[start : start + len(partials), None]
            )
            query_idx, candidate_partials = (
                start + batch_query_idx,
                partials[batch_query_idx, row_idx],
            )
            meets_threshold = (self._vec_ids[row_idx] <= last_id[query_idx]) | (
                candidate_partials >= to_beat[query_idx]
            )
            cells = (
                query_idx[meets_threshold] * len(self._row_keys)
                + row_idx[meets_threshold]
            )
            yield [
                [value]
                for value in (
                    *self._place.values(),
                    cells,
                    candidate_partials[meets_threshold],
                )
            ]

    def fully_seen(self, entries: pa.Table) -> Iterator[list]:
        query_idx, row_idx, partials, seen = self._gathered(entries)
        is_complete = seen.all(axis=0)
        yield self._scores(
            query_idx[is_complete],
            row_idx[is_complete],
            partials[:, is_complete].sum(axis=0),
        )

    def resolved(self, inputs: pa.Table) -> Iterator[list]:
        """Yield the scores that meet the cutoff.

        An unseen entry is below its threshold, so it is computed only if the row's upper bound can still qualify.
        """
        query_idx, row_idx, partials, seen = self._gathered(
            inputs.filter(inputs["cells"].is_valid())
        )
        last_id, cutoff = (
            _threshold_matrix(inputs, name)[0, query_idx]
            for name in ("last_id", "cutoff")
        )
        min_score = cutoff + (self._vec_ids[row_idx] > last_id)
        upper_bounds = np.where(
            seen, partials, _threshold_matrix(inputs, "to_beat")[:, query_idx] - 1
        )
        for list_idx in range(len(self._parts)):
            needs_fetch = ~seen[list_idx] & (upper_bounds.sum(axis=0) >= min_score)
            upper_bounds[list_idx, needs_fetch] = self._fetch(
                list_idx, query_idx[needs_fetch], row_idx[needs_fetch]
            )
        meets_cutoff = upper_bounds.sum(axis=0) >= min_score
        yield self._scores(
            query_idx[meets_cutoff],
            row_idx[meets_cutoff],
            upper_bounds[:, meets_cutoff].sum(axis=0),
        )

    def _strips(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start offset and partial score matrix of each query batch in a single tile."""
        queries, rows = (matrix.astype(self._product_type) for matrix in self._parts[0])
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            yield start, (queries[start : start + _QUERY_BATCH_SIZE] @ rows.T).astype(
                np.int64
            )

    def _fetch(
        self, list_idx: int, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        (queries, rows), partials = self._parts[list_idx], np.zeros(
            len(row_idx), self._sum_type
        )
        for start in range(0, len(row_idx), _ENTRY_BATCH_SIZE):
            batch = slice(start, start + _ENTRY_BATCH_SIZE)
            partials[batch] = (
                queries[query_idx[batch]].astype(self._sum_type) * rows[row_idx[batch]]
            ).sum(axis=1)
        return partials

    def _gathered(
        self, entries: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Unpack entries into query indices, row indices, per-list partial scores and a per-list presence mask."""
        packed_cells = entries["cells"].combine_chunks()
        cells, cell_idx = np.unique(
            packed_cells.flatten().to_numpy(), return_inverse=True
        )
        list_idx = np.repeat(
            entries["list"].to_numpy(), packed_cells.value_lengths().to_numpy()
        )
        partials, seen = (
            np.zeros((len(self._parts), len(cells)), dtype)
            for dtype in (self._sum_type, bool)
        )
        partials[list_idx, cell_idx], seen[list_idx, cell_idx] = (
            entries["partials"].combine_chunks().flatten().to_numpy(),
            True,
        )
        return *np.divmod(cells, len(self._row_keys)), partials, seen

    def _scores(
        self, query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> list:
        return [
            self._query_keys[query_idx],
            self._vec_ids[row_idx],
            scores.astype(np.int64),
        ]


def _threshold_matrix(table: pa.Table, field: str) -> np.ndarray:
    """Return one threshold field as a matrix with a row per list and a column per query."""
    thresholds_by_list = (
        table.select(["list", "thresholds"]).drop_null().sort_by("list")["thresholds"]
    )
    return np.stack(
        [thresholds.values.field(field).to_numpy() for thresholds in thresholds_by_list]
    )
