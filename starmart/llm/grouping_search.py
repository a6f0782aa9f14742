"""A single island of an island-model grouping genetic algorithm for bin packing.

See Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996). Each gene is a whole
bin. A *packing* is an array mapping each item to its bin id. Bin ids are contiguous, and -1 marks
an unassigned item.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

CROSSOVER_BINS = 4
MUTATION_BINS = 6
# Maximum length of a swap chain, in which each evicted item replaces a smaller one.
EXCHANGES = 12


@dataclass(frozen=True)
class Island:
    """A bin packing instance and the random number generator used to search it."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths, 1)[1:].astype(np.int64)

    def rank(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the fitness sort key of a packing; lower is better.

        Prefers fewer bins, then fuller ones, which make the remaining bins easier to empty.
        """
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def best_fit(self, packing: np.ndarray, disorder: float = 0.0) -> np.ndarray:
        """Place unassigned items by best-fit decreasing. ``disorder`` adds jitter to the order."""
        packing, free_space = packing.copy(), self.capacity - self.loads(packing)
        items = np.flatnonzero(packing < 0)
        priority = self.lengths[items] * (1 + disorder * self.random.random(len(items)))
        items = items[np.argsort(-priority, kind="stable")]
        usable_bins = np.flatnonzero(
            free_space >= self.lengths[items].min(initial=self.capacity)
        )
        # Entries sort by free space (high bits), with the bin id in the low 32 bits.
        open_bins = np.sort(free_space[usable_bins] << 32 | usable_bins).tolist()
        next_bin, assignments = len(free_space), []
        for size_key in (self.lengths[items] << 32).tolist():
            position = bisect_left(open_bins, size_key)
            if position < len(open_bins):
                entry = open_bins.pop(position) - size_key
            else:
                entry = (self.capacity << 32 | next_bin) - size_key
                next_bin = next_bin + 1
            assignments.append(entry & 0xFFFFFFFF)
            if entry >> 32:
                insort(open_bins, entry)
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomised variants.

        Including plain best-fit decreasing ensures the search never does worse than that baseline.
        """
        empty_packing = np.full(len(self.lengths), -1)
        return [
            self.best_fit(empty_packing, disorder=0.01 * i)
            for i in range(population_size)
        ]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some well-filled donor bins, emptying receiver bins that share items with them."""
        loads = self.loads(donor)
        well_filled = np.flatnonzero(loads >= loads.mean())
        injected = _bin_membership_mask(
            donor, self.random.choice(well_filled, CROSSOVER_BINS)
        )
        child = np.where(
            _bin_membership_mask(receiver, receiver[injected]), -1, receiver
        )
        child[injected] = (
            receiver.max() + 1 + np.unique(donor[injected], return_inverse=True)[1]
        )
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items of a few bins, sampled in proportion to their unused capacity."""
        loads = self.loads(packing)
        cum_waste = np.cumsum(np.where(loads > 0, self.capacity - loads, 0))
        sampled_bins = np.searchsorted(
            cum_waste, self.random.random(MUTATION_BINS) * cum_waste[-1]
        )
        return np.where(_bin_membership_mask(packing, sampled_bins), -1, packing)

    def exchange(self, packing: np.ndarray) -> np.ndarray:
        """Swap unassigned items for shorter packed ones, to fill bins and ease reinsertion."""
        packing, free_space = packing.copy(), self.capacity - self.loads(packing)
        movable = np.flatnonzero((packing >= 0) & (free_space[packing] > 0))
        movable = movable[np.argsort(self.lengths[movable])]
        sizes = self.lengths[movable]
        max_free_space = free_space[packing[movable]].max(initial=0)
        for item in np.flatnonzero(packing < 0):
            for _ in range(EXCHANGES):
                length = self.lengths[item]
                low, high = np.searchsorted(sizes, [length - max_free_space, length])
                bins = packing[movable[low:high]]
                gain = length - sizes[low:high]
                feasible = np.flatnonzero((bins >= 0) & (gain <= free_space[bins]))
                if not len(feasible):
                    break
                best = feasible[np.argmin(free_space[bins[feasible]] - gain[feasible])]
                free_space[bins[best]] -= gain[best]
                packing[item], item = bins[best], movable[low + best]
                packing[item] = -1
        return packing

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Generate ``num_offspring`` packings and return the top ``population_size``, best first.

        Parents compete with offspring. Stops early once the bin count reaches its lower bound.
        """
        by_rank = {self.rank(packing): packing for packing in population}
        lower_bound = -(-self.lengths.sum() // self.capacity)
        for _ in range(num_offspring):
            ranks = sorted(by_rank)[:population_size]
            if ranks[0][0] == lower_bound:
                break
            by_rank = {rank: by_rank[rank] for rank in ranks}
            # Select each parent by binary tournament.
            parent_indices = self.random.integers(len(ranks), size=(2, 2)).min(axis=1)
            child = self.crossover(*(by_rank[ranks[i]] for i in parent_indices))
            child = self.best_fit(self.exchange(self.mutate(child)))
            by_rank[self.rank(child)] = child
        return [by_rank[rank] for rank in sorted(by_rank)[:population_size]]


def _bin_membership_mask(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the items assigned to any of ``bins``."""
    bin_mask = np.zeros(packing.max() + 2, bool)
    bin_mask[bins] = True
    return bin_mask[packing]
