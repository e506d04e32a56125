"""Distributed aggregation of NumPy statistics over matrix blocks, used for model fitting."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.workspace import cached

BlockFunction = Callable[[np.ndarray], np.ndarray]
Batches = Iterator[pa.RecordBatch]

# Tree aggregation fan-in: the approximate maximum number of partial sums that a task or the driver receives.
MAX_PARTIAL_SUMS = 64


class ConvergenceWarning(RuntimeWarning):
    """A fit reached its iteration limit without converging and returned its last estimate."""


def to_matrix(*columns: pa.Array) -> np.ndarray:
    """Stack numeric columns into a matrix of doubles. A list column must have the same length in every row."""
    n_rows = len(columns[0])
    flat = (
        column.flatten() if pa.types.is_list(column.type) else column
        for column in columns
    )
    return np.hstack(
        [column.to_numpy(zero_copy_only=False).reshape(n_rows, -1) for column in flat],
        dtype=float,
    )


class MatrixBlocks:
    """A numeric DataFrame split into blocks of a few thousand rows, each processed as one matrix within a task."""

    def __init__(self, packed_df: DataFrame):
        self._packed = packed_df
        self._partitions = packed_df.rdd.getNumPartitions()

    def sum(self, statistic: BlockFunction) -> np.ndarray | None:
        """Sum a fixed-shape statistic over all blocks in one pass. Returns a flat array, or None for empty input."""

        def sum_partition(batches: Batches) -> Batches:
            return _sum_partials(
                statistic(block) for block in _deserialize_matrices(batches)
            )

        def merge_partials(batches: Batches) -> Batches:
            return _sum_partials(_deserialize_matrices(batches))

        schema = self._packed.schema
        sums, n_partitions = (
            self._packed.mapInArrow(sum_partition, schema),
            self._partitions,
        )
        while n_partitions > MAX_PARTIAL_SUMS:
            n_partitions = math.ceil(n_partitions / MAX_PARTIAL_SUMS)
            sums = sums.repartition(n_partitions).mapInArrow(merge_partials, schema)
        partial_sums = [np.frombuffer(row.cells) for row in sums.collect()]
        return np.sum(partial_sums, axis=0) if partial_sums else None

    def sample(self, sampler: BlockFunction) -> np.ndarray:
        """Collect and stack the rows ``sampler`` returns for each block. Their total must not grow with the input."""
        return np.vstack(self.gather(sampler))

    def gather(self, sampler: BlockFunction) -> list[np.ndarray]:
        """Like :meth:`sample`, but return each block's rows as a separate matrix."""

        def sample_partition(batches: Batches) -> Batches:
            return (
                _serialize_matrix(rows)
                for rows in map(sampler, _deserialize_matrices(batches))
                if len(rows)
            )

        samples = self._packed.mapInArrow(
            sample_partition, self._packed.schema
        ).collect()
        return [np.frombuffer(row.cells).reshape(row.height, -1) for row in samples]


def sum_over_blocks(rows: DataFrame, statistic: BlockFunction) -> np.ndarray | None:
    """Run :meth:`MatrixBlocks.sum` without caching, for a DataFrame that is read only once."""
    return MatrixBlocks(_packed(rows)).sum(statistic)


@contextmanager
def cached_blocks(
    rows: DataFrame, to_block: Callable[..., np.ndarray] = to_matrix
) -> Iterator[MatrixBlocks]:
    """Cache ``rows`` on the executors as serialized matrices, so that later passes avoid per-value conversion."""
    with cached(_packed(rows, to_block)) as packed_df:
        yield MatrixBlocks(packed_df)


def _packed(
    rows: DataFrame, to_block: Callable[..., np.ndarray] = to_matrix
) -> DataFrame:
    def serialize_batches(batches: Batches) -> Batches:
        return (
            _serialize_matrix(to_block(*batch.columns))
            for batch in batches
            if batch.num_rows
        )

    return rows.mapInArrow(serialize_batches, "height bigint, cells binary")


def _serialize_matrix(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"height": [len(matrix)], "cells": [matrix.astype(float, copy=False).tobytes()]}
    )


def _deserialize_matrices(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        for n_rows, cells in zip(batch["height"].to_pylist(), batch["cells"]):
            yield np.frombuffer(cells.as_buffer()).reshape(n_rows, -1)


def _sum_partials(parts: Iterator[np.ndarray]) -> Batches:
    total = None
    for part in parts:
        total = part if total is None else total + part
    if total is not None:
        yield _serialize_matrix(total.reshape(1, -1))
