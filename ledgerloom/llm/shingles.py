"""Task-local operations on shingle sets: min-max hash signatures and exact Jaccard comparison."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.batches import (
    sizes_to_offsets,
    splitmix64,
    split_words,
    iter_text_slices,
    rolling_hashes,
)

_SHINGLE_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Each of the ``permutations`` gives two signature values, its minimum and its maximum. A band holds ``band_rows``
    minima or as many maxima, all from different permutations, so it matches with probability
    ``similarity ** band_rows``. The defaults give 48 bands, with a false negative rate of about 2e-6 at exactly
    75 percent similarity and 5e-9 at 80 percent.
    """

    shingle_words: int = 5
    percent: int = 75
    permutations: int = 120
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.permutations % self.band_rows:
            raise ValueError(
                "percent must lie in (0, 100] and band_rows must divide permutations"
            )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A text with fewer than ``shingle_size`` words has one shingle, or none if it has no words.
    """
    shingle_sets = []
    for text_slice in iter_text_slices(texts):
        words = split_words(pc.ascii_lower(text_slice))
        word_hashes = words.hashes()
        shingle_hashes = rolling_hashes(word_hashes, shingle_size)
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            if end - start < shingle_size:
                shingle_sets.append(
                    rolling_hashes(word_hashes[start:end], shingle_size)[:1]
                )
            else:
                sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
                shingle_sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
    return shingle_sets


def compute_signatures(
    shingle_sets: list[np.ndarray], config: MinHashConfig
) -> np.ndarray:
    """Compute each set's min-max hash signature (Ji et al., 2013): the minima of all permutations, then the maxima.

    The fraction of equal values in two signatures is an unbiased estimate of Jaccard similarity. It needs half the
    hash evaluations of plain MinHash, and has lower variance because the minimum and maximum are different shingles.
    """
    multipliers, increments = np.random.default_rng(config.seed).integers(
        1 << 32, size=(2, config.permutations, 1), dtype=np.uint32
    )
    multipliers |= 1
    minima = np.full(
        (len(shingle_sets), config.permutations), np.iinfo(np.uint32).max, np.uint32
    )
    maxima = np.zeros_like(minima)
    for shingles, set_minima, set_maxima in zip(shingle_sets, minima, maxima):
        for start in range(0, len(shingles), _SHINGLE_CHUNK_SIZE):
            permuted = multipliers * shingles[
                start : start + _SHINGLE_CHUNK_SIZE
            ].astype(np.uint32)
            permuted += increments
            np.minimum(set_minima, permuted.min(axis=1), out=set_minima)
            np.maximum(set_maxima, permuted.max(axis=1), out=set_maxima)
    return np.hstack([minima, maxima])


def compute_band_buckets(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Return one 64-bit LSH bucket per signature and band."""
    position_salts = np.arange(signatures.shape[1], dtype=np.uint64) << np.uint64(32)
    return (
        splitmix64(signatures + position_salts)
        .reshape(len(signatures), -1, band_rows)
        .sum(axis=2)
        .view(np.int64)
    )


def cluster_similar_sets(
    shingle_sets: list[np.ndarray], labels: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Merge the clusters of sets whose exact Jaccard similarity meets the threshold, keeping the smallest label.

    Compares one set at a time against all others, without materializing pairs. After the first set is processed,
    sets that share its label are skipped, because processing the rest finds every edge to them. A group of
    duplicates of the first set therefore takes a single pass. All sets must be non-empty.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, codes, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[codes] > 1
    n_shared = np.add.reduceat(is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64)
    is_candidate = 100 * n_shared >= threshold_pct * sizes
    candidates, codes = (
        np.flatnonzero(is_candidate),
        codes[is_shared & np.repeat(is_candidate, sizes)],
    )
    offsets, sizes = sizes_to_offsets(n_shared[candidates]), sizes[candidates]
    labels, indicator = labels.copy(), np.zeros(len(doc_freqs), np.int32)

    def merge_similar(idx: int) -> None:
        set_codes = codes[offsets[idx] : offsets[idx + 1]]
        indicator[set_codes] = 1
        overlaps = np.add.reduceat(
            indicator[codes], offsets[:-1], dtype=np.int32
        ).astype(np.int64)
        indicator[set_codes], overlaps[idx] = 0, sizes[idx]
        matched_labels = labels[
            candidates[
                100 * overlaps >= threshold_pct * (sizes + sizes[idx] - overlaps)
            ]
        ]
        if matched_labels.min() != matched_labels.max():
            labels[np.isin(labels, matched_labels)] = matched_labels.min()

    if len(candidates) > 1:
        merge_similar(0)
        for idx in np.flatnonzero(labels[candidates] != labels[candidates[0]]):
            merge_similar(idx)
    return labels
