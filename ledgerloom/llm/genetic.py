"""A single island of an island-model grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

An individual is an array mapping each item to a bin index. Its genes are whole bins rather than single items.
"""

from bisect import bisect_left, insort

import numpy as np

UNPLACED = -1
INJECTION_RATE = 0.02
NUM_BINS_TO_UNPACK = 3


class Island:
    """Evolves a population of packings for one set of items."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self._fewest_possible = bin_count_lower_bound(self._lengths, capacity)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then more uneven loads, since those packings are easier to improve."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def emptiest(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the index and load of the least-loaded bin, breaking ties by lowest index."""
        loads = self._fills(packing)
        return int(loads.argmin()), int(loads.min())

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, so no result is worse than it, plus jittered variants."""
        empty_packing = np.full(len(self._lengths), UNPLACED)
        baseline = self.best_fit(empty_packing, jitter=0)
        if self.cost(baseline)[0] == self._fewest_possible:
            return [baseline]
        return [
            baseline,
            *(
                self.best_fit(empty_packing, jitter=0.1 * i)
                for i in range(1, population_size)
            ),
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Generate offspring, stopping early at the lower bound. Return the top ``population_size`` packings, best first."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_offspring):
            costs = sorted(by_cost)[:population_size]
            if costs[0][0] == self._fewest_possible:
                break
            receiver_rank, donor_rank = np.sort(
                self._random.integers(len(costs), size=2)
            )
            child = self.cross(
                by_cost[costs[receiver_rank]], by_cost[costs[donor_rank]]
            )
            by_cost = {cost: by_cost[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's well-filled bins intact into the receiver.

        Receiver bins that would contain a duplicate item are removed, along with a few underfilled bins as a
        mutation. Their remaining items are reinserted using best fit.
        """
        donor_loads = self._fills(donor)
        receiver_loads = self._fills(receiver)
        well_filled_bins = np.flatnonzero(donor_loads >= np.median(donor_loads))
        num_to_inject = 1 + self._random.integers(
            1 + int(INJECTION_RATE * len(donor_loads))
        )
        is_injected = np.isin(
            donor, self._random.choice(well_filled_bins, num_to_inject)
        )
        is_removed = np.zeros(len(receiver_loads), bool)
        is_removed[receiver[is_injected]] = True
        is_removed[
            np.argsort(
                (receiver_loads - self._capacity)
                * self._random.random(len(receiver_loads))
            )[:NUM_BINS_TO_UNPACK]
        ] = True
        child = np.where(
            is_injected,
            donor + len(receiver_loads),
            np.where(is_removed[receiver], UNPLACED, receiver),
        )
        return self.best_fit(child, jitter=self._random.choice([0, 0.3]))

    def best_fit(self, packing: np.ndarray, jitter: float) -> np.ndarray:
        """Assign each unplaced item, longest first, to the tightest-fitting bin, opening a new bin if none fits."""
        is_placed = packing != UNPLACED
        loads = np.bincount(packing[is_placed], self._lengths[is_placed]).astype(
            np.int64
        )
        packing = packing.copy()
        packing[is_placed] = (np.cumsum(loads > 0) - 1)[packing[is_placed]]
        free_space = self._capacity - loads[loads > 0]
        # Encode each open bin as free_space * stride + bin index, so a single sorted list orders bins by free space.
        stride = len(packing) + 1
        num_bins = len(free_space)
        open_bins = np.sort(
            (free_space * stride + np.arange(num_bins))[free_space > 0]
        ).tolist()
        items = np.flatnonzero(~is_placed)
        items = items[
            np.argsort(
                -self._lengths[items] * self._random.normal(1, jitter, len(items)),
                kind="stable",
            )
        ]
        assigned_bins = []
        for scaled_length in (self._lengths[items] * stride).tolist():
            pos = bisect_left(open_bins, scaled_length)
            if pos < len(open_bins):
                bin_key = open_bins.pop(pos) - scaled_length
            else:
                bin_key = self._capacity * stride + num_bins - scaled_length
                num_bins = num_bins + 1
            assigned_bins.append(bin_key % stride)
            if bin_key >= stride:
                insort(open_bins, bin_key)
        packing[items] = assigned_bins
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._lengths).astype(np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return Martello and Toth's L2 lower bound on the number of bins."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    is_large = 2 * sizes > capacity
    # For each size, compare the volume of small items at least that size with the free space in large-item bins that fit it.
    small_volume = np.cumsum((counts * sizes * ~is_large)[::-1])[::-1]
    usable_space = np.cumsum(counts * (capacity - sizes) * is_large)[::-1]
    return int(
        counts[is_large].sum()
        + -(-max(0, (small_volume - usable_space).max()) // capacity)
    )
