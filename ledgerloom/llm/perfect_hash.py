"""Sharded minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

A key's hash determines its shard and its bucket within that shard. Each bucket stores a *pilot* that maps its keys to
slots without collisions, so the ``n`` keys of a shard fill exactly the slots 0 to ``n - 1``. Unknown keys also map to a
slot, and are rejected by comparing them with the key stored there.
"""

from collections.abc import Mapping
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerloom.llm.batches import sizes_to_offsets, splitmix64

NOT_FOUND = -1
# This seed makes the hashes match Spark's ``xxhash64``, which is used to assign keys to shards.
_SEED = 42


class Shard(NamedTuple):
    """Keys in slot order and one pilot per bucket. A negative pilot is the bitwise complement of its only key's slot.

    Pilots cannot resolve 64-bit hash collisions, so all but the first colliding key are stored after the hashed slots.
    """

    keys: pa.Array
    pilots: np.ndarray


def key_hashes(keys: pa.Array) -> np.ndarray:
    encoded = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(_SEED)), np.uint64, len(encoded)
    )


def build_shard(keys: pa.Array) -> Shard:
    """Assign distinct keys to slots, processing the largest buckets first while most slots are still free."""
    hashes, key_indices = np.unique(key_hashes(keys), return_index=True)
    n_slots = len(hashes)
    buckets = _compute_positions(hashes, np.zeros(n_slots), n_slots)
    bucket_sizes = np.bincount(buckets, minlength=n_slots)[buckets]
    pilots = np.zeros(n_slots, np.int32)
    slot_to_key = np.full(n_slots, NOT_FOUND)

    for bucket_size in np.unique(bucket_sizes[bucket_sizes > 1])[::-1]:
        members = np.flatnonzero(bucket_sizes == bucket_size)
        pending = members[np.argsort(buckets[members], kind="stable")].reshape(
            -1, bucket_size
        )
        for pilot in count(1):
            slots = _compute_positions(hashes[pending], np.array([pilot]), n_slots)
            is_assigned = _claim_slots(slot_to_key, slots, pending)
            pilots[buckets[pending[is_assigned, 0]]] = pilot
            pending = pending[~is_assigned]
            if not len(pending):
                break

    singletons = np.flatnonzero(bucket_sizes == 1)
    free_slots = np.flatnonzero(slot_to_key == NOT_FOUND)
    pilots[buckets[singletons]], slot_to_key[free_slots] = ~free_slots, singletons
    collision_indices = np.setdiff1d(np.arange(len(keys)), key_indices)
    return Shard(
        keys.take(np.concatenate([key_indices[slot_to_key], collision_indices])), pilots
    )


def _compute_positions(
    hashes: np.ndarray, pilots: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Map each hash to a position using its pilot. Pilot 0 gives the bucket index."""
    return (
        splitmix64(hashes ^ splitmix64(pilots.astype(np.uint64))) % np.uint64(sizes)
    ).astype(np.int64)


def _claim_slots(
    slot_to_key: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Assign each bucket (one per row) its slots if all are free and it is the first candidate to request each one."""
    candidates = np.flatnonzero((slot_to_key[slots] == NOT_FOUND).all(axis=1))
    is_first = np.zeros(slots[candidates].shape, bool)
    is_first.flat[np.unique(slots[candidates], return_index=True)[1]] = True
    is_assigned = np.zeros(len(slots), bool)
    is_assigned[candidates[is_first.all(axis=1)]] = True
    slot_to_key[slots[is_assigned]] = keys[is_assigned]
    return is_assigned


class PerfectHash:
    """A perfect hash table whose shards are concatenated to allow vectorised batch lookups."""

    def __init__(self, shards: Mapping[int, Shard], n_shards: int):
        shard_ids = sorted(shards)
        n_keys, n_pilots = np.zeros((2, n_shards), np.int64)
        n_keys[shard_ids] = [len(shards[shard_id].keys) for shard_id in shard_ids]
        n_pilots[shard_ids] = [len(shards[shard_id].pilots) for shard_id in shard_ids]
        self._first_slots = sizes_to_offsets(n_keys)
        self._first_pilots = sizes_to_offsets(n_pilots)
        self._keys = pa.concat_arrays([shards[shard_id].keys for shard_id in shard_ids])
        self._pilots = np.concatenate(
            [shards[shard_id].pilots for shard_id in shard_ids]
        )
        shard, slot = self.split(np.arange(len(self)))
        self._twins = np.flatnonzero(slot >= n_pilots[shard])

    def __len__(self) -> int:
        return len(self._keys)

    def find(self, keys: pa.Array) -> np.ndarray:
        """Return each key's global slot across all shards, or ``NOT_FOUND``."""
        hashes = key_hashes(keys)
        shard_sizes = np.diff(self._first_pilots)
        shard_ids = hashes.view(np.int64) % len(shard_sizes)
        candidates = np.flatnonzero(shard_sizes[shard_ids])
        hashes, shard_ids, sizes = (
            hashes[candidates],
            shard_ids[candidates],
            shard_sizes[shard_ids[candidates]],
        )
        pilots = self._pilots[
            self._first_pilots[shard_ids]
            + _compute_positions(hashes, np.zeros(1), sizes)
        ]
        slots = self._first_slots[shard_ids] + np.where(
            pilots < 0, ~pilots, _compute_positions(hashes, pilots, sizes)
        )
        is_match = pc.equal(self._keys.take(slots), keys.take(candidates)).to_numpy(
            zero_copy_only=False
        )

        result = np.full(len(keys), NOT_FOUND)
        result[candidates[is_match]] = slots[is_match]
        for slot in self._twins:
            result[pc.equal(keys, self._keys[slot]).to_numpy(zero_copy_only=False)] = (
                slot
            )
        return result

    def split(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert global slots to shard ids and shard-local slots."""
        shard_ids = np.searchsorted(self._first_slots, slots, "right") - 1
        return shard_ids, slots - self._first_slots[shard_ids]
