"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), run on a single island.

A packing is an array mapping each item to its bin, with bins numbered consecutively. The genes are
the bins: offspring inherit whole bins, never individual item assignments.
"""

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 4
_MUTATED_BINS = 3
# Relative noise applied to the lengths to vary the item order across the initial population.
_INITIAL_POPULATION_NOISE = 0.02


class Island:
    """Evolves packings for items whose `lengths` are sorted in descending order."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = bin_count_lower_bound(self._lengths, capacity)

    def found(self, size: int) -> list[np.ndarray]:
        """Initialize a population using best-fit decreasing, then best fit on perturbed orders."""
        item_count, population = len(self._lengths), []
        for noise in [0, *[_INITIAL_POPULATION_NOISE] * (size - 1)]:
            order = np.argsort(
                -self._lengths * self._random.normal(1, noise, item_count),
                kind="stable",
            )
            population.append(self._best_fit(np.full(item_count, _UNASSIGNED), order))
            if self._is_optimal(population[-1]):
                break
        return population

    def evolve(
        self, population: list[np.ndarray], size: int, births: int
    ) -> list[np.ndarray]:
        """Generate up to `births` offspring and return the best `size` packings, best first."""
        by_cost = {cost(packing, self._lengths): packing for packing in population}
        for _ in range(births):
            costs = sorted(by_cost)[:size]
            if self._is_optimal(by_cost[costs[0]]):
                break
            parent_ranks = np.sort(self._random.integers(len(costs), size=2))
            mother, father = (by_cost[costs[rank]] for rank in parent_ranks)
            child = self._repair(self._mutate(self.cross(father, mother)))
            by_cost = {key: by_cost[key] for key in costs} | {
                cost(child, self._lengths): child
            }
        return [by_cost[key] for key in sorted(by_cost)[:size]]

    def cross(self, father: np.ndarray, mother: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some whole, well-filled bins of `father` into `mother`.

        Bins of `mother` that contain an injected item are removed, unassigning their other items.
        """
        loads = np.bincount(father, self._lengths)
        well_filled = np.flatnonzero(loads >= loads.mean())
        # Favor bins whose items come from underfilled bins in `mother`.
        free_space = self._capacity - np.bincount(mother, self._lengths)
        weights = np.bincount(father, free_space[mother])[well_filled]
        selected_bins = well_filled[
            self._draw(weights, self._random.integers(_MAX_INJECTED_BINS) + 1)
        ]
        is_injected = np.isin(father, selected_bins)
        child = np.where(np.isin(mother, mother[is_injected]), _UNASSIGNED, mother)
        return np.where(is_injected, len(free_space) + father, child)

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items of a few random bins, favoring bins with more free space."""
        packing = _renumber_bins(packing)
        removed_bins = self._draw(self._free_space(packing), _MUTATED_BINS)
        return _renumber_bins(
            np.where(np.isin(packing, removed_bins), _UNASSIGNED, packing)
        )

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        """Swap unassigned items in for shorter ones where they fit, then best-fit the remainder."""
        free_space = self._free_space(packing)
        assigned = np.flatnonzero(packing != _UNASSIGNED)
        assigned = assigned[free_space[packing[assigned]] > 0]
        bins = packing[assigned]
        lengths = self._lengths[assigned]
        for item in np.flatnonzero(packing == _UNASSIGNED) if len(assigned) else ():
            gains = self._lengths[item] - lengths
            gains[gains > free_space[bins]] = 0
            if gains[swap_index := gains.argmax()] > 0:
                free_space[bins[swap_index]] -= gains[swap_index]
                packing[assigned[swap_index]], packing[item] = (
                    _UNASSIGNED,
                    bins[swap_index],
                )
                assigned[swap_index], lengths[swap_index] = item, self._lengths[item]
        return self._best_fit(packing, np.flatnonzero(packing == _UNASSIGNED))

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of `items` to the fullest bin it fits in, opening a new bin if none fits."""
        free_space = self._free_space(packing)
        radix = len(packing)
        # Encode (free space, bin index) as one integer so that a single binary search finds both.
        bin_keys = np.sort(free_space * radix + np.arange(len(free_space))).tolist()
        for item, scaled_length in zip(
            items.tolist(), (self._lengths[items] * radix).tolist()
        ):
            index = bisect_left(bin_keys, scaled_length)
            bin_key = (
                bin_keys.pop(index)
                if index < len(bin_keys)
                else self._capacity * radix + len(bin_keys)
            )
            insort(bin_keys, bin_key - scaled_length)
            packing[item] = bin_key % radix
        return packing

    def _free_space(self, packing: np.ndarray) -> np.ndarray:
        return self._capacity - np.bincount(packing + 1, self._lengths)[1:].astype(
            np.int64
        )

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        cumulative_weights = np.cumsum(weights + 0.1)
        return cumulative_weights.searchsorted(
            self._random.uniform(0, cumulative_weights[-1], count)
        )

    def _is_optimal(self, packing: np.ndarray) -> bool:
        return packing.max() < self._fewest_bins


def cost(packing: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Lower is better: prefer fewer bins, then uneven loads, as a light bin is easier to empty."""
    loads = np.bincount(packing, lengths)
    return len(loads), -float(loads @ loads)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing (L2 of Martello and Toth, 1990).

    For each threshold, items too long to share a bin with an item of that length count as whole
    bins, items shorter than the threshold are ignored, and the rest contribute their length.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_volume = np.cumsum(counts * np.arange(capacity + 1))
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    medium_volume = cum_volume[capacity - thresholds] - cum_volume[thresholds - 1]
    bounds = (
        cum_counts[-1]
        - cum_counts[capacity - thresholds]
        + -(-medium_volume // capacity)
    )
    return int(max(1, bounds.max(), cum_counts[-1] - cum_counts[capacity // 2]))


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    is_used = np.bincount(packing + 1)[1:] > 0
    return np.append(np.cumsum(is_used) - 1, _UNASSIGNED)[packing]
