"""Exact, adaptively refined histograms of good and bad counts for many features at once.

Ranking every value of every feature would shuffle the table many times. Instead, a few randomly sampled values serve
as boundaries, one pass counts the rows at and between them, and only the gaps that the caller selects are split
further (selection by sampling, after Floyd and Rivest, 1975). Each iteration narrows those gaps severalfold without
shuffling the data. Randomness affects only the number of passes, never the counts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ledgerloom.functions.syntax import quoted
from ledgerloom.operators.blocks import MatrixBlocks, cached_blocks

# The expected number of boundaries sampled per feature and iteration.
NEW_FENCES = 2048


@dataclass(frozen=True)
class Histogram:
    """Label counts per cell of one feature.

    Odd cells are the boundary values (``fences``); even cells are the gaps (open intervals) around them.
    """

    fences: np.ndarray
    goods: np.ndarray
    bads: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.goods + self.bads


def build_label_histograms(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    select_cells: Callable[[Histogram], np.ndarray],
) -> dict[str, Histogram]:
    """Refine each feature's histogram until every cell chosen by ``select_cells`` has at most one distinct value.

    Features must not be null. A boundary is kept only if it or an adjacent gap is selected, so histograms stay small.
    """
    with cached_blocks(rows.selectExpr(*map(quoted, [label, *features]))) as blocks:
        histograms, boundaries = {}, dict.fromkeys(
            range(1, len(features) + 1), np.empty(0)
        )
        while True:
            histograms |= _count_cells(blocks, boundaries)
            masks = {column: select_cells(histograms[column]) for column in boundaries}
            gap_probs = {
                column: _gap_sampling_probabilities(histograms[column], masks[column])
                for column in boundaries
            }
            if not (
                to_refine := {
                    c: (boundaries[c], probs)
                    for c, probs in gap_probs.items()
                    if probs.any()
                }
            ):
                return dict(zip(features, histograms.values()))
            columns, values = _sample_boundaries(blocks, to_refine).T
            boundaries = {
                c: np.union1d(
                    _prune_boundaries(boundaries[c], masks[c]), values[columns == c]
                )
                for c in to_refine
            }


def _cell_bounds(sorted_values: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return the start offset of each cell in ``sorted_values``, followed by the end offset of the last cell."""
    offsets = np.column_stack(
        [np.searchsorted(sorted_values, boundaries, side) for side in ("left", "right")]
    )
    return np.concatenate([[0], offsets.ravel(), [len(sorted_values)]])


def _count_cells(
    blocks: MatrixBlocks, boundaries: dict[int, np.ndarray]
) -> dict[int, Histogram]:
    def count_block(block: np.ndarray) -> np.ndarray:
        classes = [block[block[:, 0] == label] for label in (0, 1)]
        cells = (
            _cell_bounds(np.sort(rows[:, column]), edges)
            for rows in classes
            for column, edges in boundaries.items()
        )
        return np.concatenate([np.diff(bounds) for bounds in cells])

    end_offsets = np.cumsum([2 * len(edges) + 1 for edges in boundaries.values()])
    counts = blocks.sum(count_block)
    by_class = (
        np.zeros((2, end_offsets[-1])) if counts is None else counts.reshape(2, -1)
    )
    by_column = np.split(by_class.astype(int), end_offsets, axis=1)
    return {
        column: Histogram(edges, *cell_counts)
        for (column, edges), cell_counts in zip(boundaries.items(), by_column)
    }


def _gap_sampling_probabilities(histogram: Histogram, mask: np.ndarray) -> np.ndarray:
    """Return each gap's per-row sampling probability. The selected gaps share the ``NEW_FENCES`` budget evenly."""
    sizes = histogram.sizes[::2]
    needs_split = mask[::2] & (sizes > 0)
    return needs_split * np.minimum(
        NEW_FENCES / np.maximum(needs_split.sum() * sizes, 1), 1
    )


def _sample_boundaries(
    blocks: MatrixBlocks, to_refine: dict[int, tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Sample new boundaries and return them as (column index, value) rows."""

    def sample_block(block: np.ndarray) -> np.ndarray:
        rng, samples = np.random.default_rng(), []
        for column, (boundaries, gap_probs) in to_refine.items():
            sorted_values = np.sort(block[:, column])
            cell_probs = np.insert(gap_probs, np.arange(1, len(gap_probs)), 0)
            row_probs = np.repeat(
                cell_probs, np.diff(_cell_bounds(sorted_values, boundaries))
            )
            values = np.unique(
                sorted_values[rng.random(len(sorted_values)) < row_probs]
            )
            samples.append(np.column_stack([np.full(len(values), column), values]))
        return np.vstack(samples)

    return blocks.sample(sample_block)


def _prune_boundaries(boundaries: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return boundaries[mask[:-1:2] | mask[1::2] | mask[2::2]]
