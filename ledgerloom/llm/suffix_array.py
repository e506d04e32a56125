"""Find long repeated sequences in a token stream using a suffix array."""

import numpy as np


def build_suffix_intervals(
    tokens: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` tokens using prefix doubling (Manber and Myers, 1993).

    Returns the suffix array and the start index of each interval in it whose suffixes share a prefix of at least
    ``depth`` tokens. Sorting deeper is unnecessary: a longer repeat is exactly covered by the intervals of its own
    suffixes. ``tokens`` must be non-negative and below ``2 ** 31``.
    """
    ranks, prefix_len = tokens.astype(np.int64) + 1, 1
    while True:
        step = min(prefix_len, depth - prefix_len)
        keys = ranks << 31
        keys[: max(len(keys) - step, 0)] += ranks[step:]
        suffix_array = np.argsort(keys)
        is_interval_start = np.diff(keys[suffix_array], prepend=-1) != 0
        prefix_len += step
        if prefix_len == depth:
            return suffix_array, np.flatnonzero(is_interval_start)
        ranks[suffix_array] = np.cumsum(is_interval_start)
