"""Feature vectors with a few dense numeric values followed by any number of sparse binary flags.

In a table, a vector is a struct of ``numbers``, ``slots`` (the indices of its set flags) and ``n_flags``. A plain
numeric array is a vector without flags. Time and memory for a block of points scale with the number of set flags,
not with ``n_flags``. Cluster centres are few, so they are stored as dense arrays.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from ledgerloom.operators.blocks import to_matrix

# Number of shared flags processed at a time when comparing two sets of points.
_FLAG_CHUNK_SIZE = 1024


def sparse_vector_sql(numeric_columns: Sequence[str], slots: str, n_flags: int) -> str:
    """Build the SQL expression for a vector from double columns and an array of distinct flag indices."""
    return f"named_struct('numbers', array({', '.join(numeric_columns)}), 'slots', {slots}, 'n_flags', {n_flags})"


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


@dataclass(frozen=True)
class Points:
    """A batch of sparse vectors.

    Point ``i`` consists of ``numbers[i]``, the next ``n_set[i]`` entries of ``slots``, and the random ``draws[i]``.
    """

    draws: np.ndarray
    numbers: np.ndarray
    n_set: np.ndarray
    slots: np.ndarray
    n_flags: int

    @classmethod
    def of(cls, vectors: pa.Array, draws: pa.Array | None = None) -> "Points":
        draw_values = np.zeros(len(vectors)) if draws is None else draws.to_numpy()
        if not pa.types.is_struct(vectors.type):
            return cls(
                draw_values,
                to_matrix(vectors),
                np.zeros(len(vectors), int),
                np.zeros(0, int),
                0,
            )
        numbers, slots, n_flags = vectors.flatten()
        flag_fields = (
            slots.value_lengths().to_numpy(),
            slots.flatten().to_numpy(),
            n_flags[0].as_py(),
        )
        return cls(draw_values, to_matrix(numbers), *flag_fields)

    @classmethod
    def unpacked(cls, *blocks: np.ndarray) -> "Points":
        """Deserialise and concatenate one or more :meth:`packed` blocks."""
        parts = []
        for (buffer,) in blocks:
            n_points, n_numbers, n_flags = buffer[:3].astype(int)
            parts.append(
                np.split(
                    buffer[3:], np.cumsum([n_points, n_points * n_numbers, n_points])
                )
            )
        draws, numbers, n_set, slots = map(np.concatenate, zip(*parts))
        return cls(
            draws,
            numbers.reshape(-1, n_numbers),
            n_set.astype(int),
            slots.astype(int),
            int(n_flags),
        )

    def packed(self) -> np.ndarray:
        """Serialise the points to a single row of doubles, the format used for cached blocks."""
        header = [*self.numbers.shape, self.n_flags]
        return np.concatenate(
            [header, self.draws, self.numbers.ravel(), self.n_set, self.slots]
        )[None]

    def __len__(self) -> int:
        return len(self.draws)

    @cached_property
    def _owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_set)

    def take(self, indices: np.ndarray) -> "Points":
        n_set = self.n_set[indices]
        offsets = np.cumsum(self.n_set)[indices] - np.cumsum(n_set)
        slots = self.slots[np.arange(n_set.sum()) + np.repeat(offsets, n_set)]
        return Points(
            self.draws[indices], self.numbers[indices], n_set, slots, self.n_flags
        )

    def flags_among(self, slots: np.ndarray) -> np.ndarray:
        """Return a dense indicator matrix with one column per index in ``slots``, which must be sorted ascending."""
        flags = np.zeros((len(self), len(slots)))
        mask = np.isin(self.slots, slots)
        flags[self._owners[mask], np.searchsorted(slots, self.slots[mask])] = 1
        return flags

    def as_centre(self, index: int) -> np.ndarray:
        return np.append(
            self.numbers[index],
            np.bincount(self.slots[self._owners == index], minlength=self.n_flags),
        )

    def squared_norms(self) -> np.ndarray:
        return squared_norms(self.numbers) + self.n_set

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return squared Euclidean distances, with one column per centre.

        For a centre coordinate ``c``, a set flag contributes ``(1 - c)**2`` instead of ``c**2``, or ``1 - 2c`` more.
        """
        columns = []
        for numbers, flags in zip(*np.split(centres, [self.numbers.shape[1]], axis=1)):
            flag_distances = (
                flags @ flags
                + self.n_set
                - 2 * np.bincount(self._owners, flags[self.slots], len(self))
            )
            columns.append(
                squared_norms(self.numbers - numbers) + np.maximum(flag_distances, 0)
            )
        return np.stack(columns, axis=1)

    def differing_flags(self, other: "Points") -> np.ndarray:
        """Return pairwise Hamming distances between the flags of these points (rows) and ``other`` (columns)."""
        distances = np.add.outer(self.n_set, other.n_set, dtype=float)
        shared_slots = np.intersect1d(self.slots, other.slots)
        for start in range(0, len(shared_slots), _FLAG_CHUNK_SIZE):
            chunk = shared_slots[start : start + _FLAG_CHUNK_SIZE]
            distances -= 2 * self.flags_among(chunk) @ other.flags_among(chunk).T
        return distances

    def sums(
        self, labels: np.ndarray, n_labels: int, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the dense, optionally weighted sum of the points for each label in ``range(n_labels)``."""
        weights = np.ones(len(self)) if weights is None else weights
        numeric_sums = (
            (labels == np.arange(n_labels)[:, None]) * weights
        ) @ self.numbers
        flat_indices = labels[self._owners] * self.n_flags + self.slots
        flag_sums = np.bincount(
            flat_indices, weights[self._owners], n_labels * self.n_flags
        )
        return np.hstack([numeric_sums, flag_sums.reshape(n_labels, self.n_flags)])
