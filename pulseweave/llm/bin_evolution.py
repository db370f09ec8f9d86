"""A single island of a grouping genetic algorithm (Falkenauer) for bin packing, where each gene is a whole bin.

A packing is an array that maps each item to a bin id. Bin ids are contiguous and start at zero.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np

_POPULATION_SIZE = 6
_MAX_INJECTED_BINS = 12
_MAX_REMOVED_BINS = 4
_UNPLACED = -1


class Island:
    """A population of packings of the same items, sorted best first. ``lengths`` must be positive and descending."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng
        self.population: list[np.ndarray] = []
        self.costs: list[tuple[int, float]] = []

    def fewest_possible(self) -> int:
        """Return a lower bound on the bin count. An item that cannot fit with the smallest counts as a full bin."""
        needs_own_bin = self.lengths + self.lengths[-1] > self.capacity
        volume_bound = needs_own_bin.sum() + -(
            -self.lengths[~needs_own_bin].sum() // self.capacity
        )
        return max(volume_bound, (2 * self.lengths > self.capacity).sum())

    def found(self) -> None:
        """Seed the population with best-fit decreasing and greedy fill, so the best packing is no worse than either."""
        self.admit(
            [
                self.best_fit(np.full(len(self.lengths), _UNPLACED)),
                self.filled(self.lengths),
            ]
        )

    def admit(self, packings: Iterable[np.ndarray]) -> None:
        """Add packings to the population and keep the best: fewest bins first, then largest sum of squared loads."""
        for packing in packings:
            loads = self.fills(packing)
            cost = len(loads), -float(loads @ loads)
            if cost not in self.costs:
                index = bisect_left(self.costs, cost)
                self.costs.insert(index, cost)
                self.population.insert(index, packing)
        del self.costs[_POPULATION_SIZE:], self.population[_POPULATION_SIZE:]

    def evolve(self, generations: int) -> None:
        """Run tournament selection, crossover and mutation once per generation, stopping early at the lower bound."""
        for _ in range(generations):
            recipient_idx, donor_idx = self.random.integers(
                len(self.population), size=(2, 2)
            ).min(axis=1)
            child = self.crossover(
                self.population[recipient_idx], self.population[donor_idx]
            )
            self.admit([child, self.mutated(child)])
            if self.costs[0][0] <= self.fewest_possible():
                return

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load (total item length) of each bin."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, drop recipient bins that share their items, and best-fit the freed items."""
        loads = self.fills(donor)
        well_filled = np.flatnonzero(loads >= np.median(loads))
        is_injected = np.isin(
            donor,
            self.random.choice(
                well_filled, self.random.integers(_MAX_INJECTED_BINS) + 1
            ),
        )
        child = np.where(
            np.isin(recipient, recipient[is_injected]), _UNPLACED, recipient
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        return self.best_fit(_renumber_bins(child))

    def mutated(self, packing: np.ndarray) -> np.ndarray:
        """Return a copy with a few random bins repacked, favouring those with the most free space."""
        free_space = self.capacity - self.fills(packing)
        underfilled_bins = np.argsort(
            -free_space * self.random.random(len(free_space))
        )[:_MAX_REMOVED_BINS]
        repack_mask = np.isin(
            packing,
            [
                *underfilled_bins,
                *self.random.integers(len(free_space), size=_MAX_REMOVED_BINS),
            ],
        )
        child = packing.copy()
        child[repack_mask] = self.filled(self.lengths[repack_mask]) + len(free_space)
        return _renumber_bins(child)

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, longest first, to the bin with the least free space that still fits it."""
        free_space = self.capacity - self.fills(packing)
        open_bins = np.flatnonzero(free_space >= self.lengths[-1])
        num_bins = len(free_space)
        gaps = sorted(zip(free_space[open_bins].tolist(), open_bins.tolist()))
        unplaced_items = np.flatnonzero(packing == _UNPLACED)
        for item, length in zip(
            unplaced_items.tolist(), self.lengths[unplaced_items].tolist()
        ):
            index = bisect_left(gaps, (length, 0))
            gap, bin_id = (
                gaps.pop(index) if index < len(gaps) else (self.capacity, num_bins)
            )
            packing[item], num_bins = bin_id, max(num_bins, bin_id + 1)
            insort(gaps, (gap - length, bin_id))
        return packing

    def filled(self, lengths: np.ndarray) -> np.ndarray:
        """Fill bins greedily: the longest item, then an exact fit (one item or a random pair), else the longest fit."""
        counts = np.bincount(lengths, minlength=self.capacity + 1)
        end_offsets = np.cumsum(counts[::-1])[::-1]
        available = counts > 0
        packing = np.empty(len(lengths), np.int64)
        num_bins = 0
        free_space = 0
        for rand in self.random.random(len(lengths)).tolist():
            if not available[: free_space + 1].any():
                num_bins, free_space = num_bins + 1, self.capacity
            length = free_space - int(available[free_space::-1].argmax())
            if length < free_space < self.capacity:
                pair_lengths = np.flatnonzero(
                    available[: free_space + 1] & available[free_space::-1]
                )
                # Bias towards pairs of similar length to save short items for small gaps.
                length = (
                    int(pair_lengths[int(len(pair_lengths) * (1 + rand**3) / 2)])
                    if len(pair_lengths)
                    else length
                )
            packing[end_offsets[length] - counts[length]] = num_bins - 1
            counts[length] -= 1
            available[length], free_space = counts[length] > 0, free_space - length
        return packing


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    is_used = np.bincount(packing + 1) > 0
    is_used[0] = False
    return (np.cumsum(is_used) - 1)[packing + 1]
