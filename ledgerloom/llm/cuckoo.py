"""A cuckoo filter (Fan et al., 2014) with batch operations on 64-bit hash keys."""

import numpy as np

from ledgerloom.llm.batches import splitmix64

SLOTS_PER_BUCKET = 4
BUILD_LOAD_FACTOR = 0.8
_MAX_KICKS = 200
_FINGERPRINT_DTYPE = np.dtype("<u2")


class CuckooFilter:
    """Stores a 16-bit fingerprint of each key in one of two candidate buckets; 0 marks an empty slot.

    There are no false negatives as long as only inserted keys are deleted. The false positive rate is about 1 in 10,000.
    """

    def __init__(self, stored: bytes):
        self._table = (
            np.frombuffer(stored, _FINGERPRINT_DTYPE)
            .reshape(-1, SLOTS_PER_BUCKET)
            .copy()
        )

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build the smallest filter that holds ``keys`` with spare capacity."""
        num_buckets = (
            1 << int(len(keys) / (SLOTS_PER_BUCKET * BUILD_LOAD_FACTOR)).bit_length()
        )
        while not (
            cuckoo_filter := cls(
                bytes(num_buckets * SLOTS_PER_BUCKET * _FINGERPRINT_DTYPE.itemsize)
            )
        ).insert(keys):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(keys)
        candidates = np.hstack(
            [self._table[buckets], self._table[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert ``keys``. Return False if the filter is full: it has lost fingerprints and must be rebuilt larger."""
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            pending = ~self._swap(buckets, np.zeros_like(fingerprints), fingerprints)
            fingerprints = fingerprints[pending]
            buckets = buckets[pending]
            if not len(fingerprints):
                return True
            full_buckets, first_indices = np.unique(buckets, return_index=True)
            slots = rng.integers(SLOTS_PER_BUCKET, size=len(full_buckets))
            fingerprints[first_indices], self._table[full_buckets, slots] = (
                self._table[full_buckets, slots],
                fingerprints[first_indices],
            )
            buckets = self._other(buckets, fingerprints)
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Remove one fingerprint per key. Every key must have been inserted previously."""
        fingerprints, buckets = self._locate(keys)
        empty = np.zeros_like(fingerprints)
        pending = ~self._swap(buckets, fingerprints, empty)
        self._swap(
            self._other(buckets, fingerprints)[pending],
            fingerprints[pending],
            empty[pending],
        )

    def _swap(
        self, buckets: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        """Replace one ``old`` with ``new`` in each bucket and return a success mask. Same-bucket updates run in order."""
        replaced = np.zeros(len(buckets), bool)
        pending = np.arange(len(buckets))
        while len(pending):
            matches = self._table[buckets[pending]] == old[pending, None]
            has_match = matches.any(axis=1)
            pending = pending[has_match]
            slots = matches[has_match].argmax(axis=1)
            unique_buckets, first_indices = np.unique(
                buckets[pending], return_index=True
            )
            self._table[unique_buckets, slots[first_indices]] = new[
                pending[first_indices]
            ]
            replaced[pending[first_indices]] = True
            pending = np.delete(pending, first_indices)
        return replaced

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64(keys.view(np.uint64)).view(np.int64)
        return ((hashes >> 32) % 0xFFFF + 1).astype(_FINGERPRINT_DTYPE), hashes & (
            len(self._table) - 1
        )

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ splitmix64(fingerprints.astype(np.uint64)).view(np.int64)) & (
            len(self._table) - 1
        )
