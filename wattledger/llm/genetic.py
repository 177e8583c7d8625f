"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to a bin ID, with IDs numbered consecutively from 0. Genes
are whole bins, so a child inherits bins rather than individual item assignments.
"""

from collections import defaultdict

import numpy as np

_UNPLACED = -1
_INJECTED_BINS = 4
_MUTATED_BINS = 3


class _SizeBuckets:
    """Values bucketed by size, with `sizes` as a bitmask of the non-empty buckets."""

    def __init__(self) -> None:
        self.sizes = 0
        self.stock = defaultdict(list)

    def put(self, size: int, value: int) -> None:
        self.stock[size].append(value)
        self.sizes |= 1 << size

    def take(self, size: int) -> int:
        value = self.stock[size].pop()
        if not self.stock[size]:
            self.sizes ^= 1 << size
        return value

    def smallest_from(self, size: int) -> int:
        """Return the smallest available size that is at least `size`, or 0 if there is none."""
        mask = self.sizes >> size
        return size + (mask & -mask).bit_length() - 1 if mask else 0

    def largest_up_to(self, size: int) -> int:
        """Return the largest available size that is at most `size`, or 0 if there is none."""
        return max((self.sizes & ((2 << size) - 1)).bit_length() - 1, 0)


class Island:
    """Evolves a population of packings for items with `lengths` between 1 and `capacity`."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return (bin count, negated sum of squared loads), where lower is better.

        Ties on bin count favour uneven loads, since a nearly empty bin is easier to eliminate.
        """
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Assign unplaced items using best-fit decreasing: longest first, into the tightest bin."""
        packing, loads = packing.copy(), self._fills(packing)
        items = np.flatnonzero(packing == _UNPLACED)
        items = items[np.argsort(-self._lengths[items], kind="stable")]
        bin_slack = self._capacity - loads
        min_length = self._lengths[items].min(initial=self._capacity)
        candidate_bins = np.flatnonzero((loads > 0) & (bin_slack >= min_length))
        open_bins = _SizeBuckets()
        for slack, bin_id in zip(
            bin_slack[candidate_bins].tolist(), candidate_bins.tolist()
        ):
            open_bins.put(slack, bin_id)

        bin_count, assignments = len(loads), []
        for length in self._lengths[items].tolist():
            if slack := open_bins.smallest_from(length):
                bin_id = open_bins.take(slack)
            else:
                slack = self._capacity
                bin_id = bin_count
                bin_count = bin_count + 1
            assignments.append(bin_id)
            if slack > length:
                open_bins.put(slack - length, bin_id)
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _fill_bin_by_bin(self) -> np.ndarray:
        """Start each bin with the longest item, then try to fill it exactly with one or two more."""
        unplaced = _SizeBuckets()
        order = self._random.permutation(len(self._lengths))
        for item, length in zip(order.tolist(), self._lengths[order].tolist()):
            unplaced.put(length, item)
        min_fraction = self._random.uniform(0, 0.35)

        def select_next_length(slack: int) -> int:
            largest = unplaced.largest_up_to(slack)
            candidate = (
                unplaced.largest_up_to(slack // 2)
                if largest < slack < self._capacity
                else 0
            )
            while candidate > min_fraction * slack and candidate + largest >= slack:
                if len(unplaced.stock[slack - candidate]) > (2 * candidate == slack):
                    return candidate
                candidate = unplaced.largest_up_to(candidate - 1)
            return largest

        packing = np.empty(len(order), np.int32)
        bin_id = 0
        while unplaced.sizes:
            slack = self._capacity
            while length := select_next_length(slack):
                packing[unplaced.take(length)] = bin_id
                slack -= length
            bin_id += 1
        return packing

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population from one best-fit decreasing packing plus randomized ones.

        Including best-fit decreasing guarantees the final result is no worse than that baseline.
        """
        empty_packing = np.full(len(self._lengths), _UNPLACED, np.int32)
        return [
            self.best_fit(empty_packing),
            *(self._fill_bin_by_bin() for _ in range(count - 1)),
        ]

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        """Return a mask of up to `count` bins, sampled in proportion to their weights."""
        cum_weights = np.cumsum(weights)
        selected = np.zeros(len(weights), bool)
        selected[
            np.searchsorted(cum_weights, self._random.random(count) * cum_weights[-1])
        ] = True
        return selected & (weights > 0)

    def child(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child packing by crossover, mutation and best-fit repair.

        Crossover injects well-filled donor bins into the receiver, weighted by how much they reduce
        slack for their items. Receiver bins containing those items are removed, and mutation
        removes a few more bins with unused capacity.
        """
        slack, donor_slack = (
            self._capacity - self._fills(parent) for parent in (receiver, donor)
        )
        gain = np.bincount(donor, np.maximum(slack[receiver] - donor_slack[donor], 0))
        is_injected = self._draw(
            gain * (donor_slack <= donor_slack.mean()), _INJECTED_BINS
        )[donor]

        is_bin_removed = self._draw(slack**2, _MUTATED_BINS)
        is_bin_removed[receiver[is_injected]] = True
        packing = np.where(is_bin_removed[receiver], _UNPLACED, receiver)
        packing[is_injected] = donor[is_injected] + len(slack)
        return self.best_fit(packing)

    def evolve(
        self, population: list[np.ndarray], size: int, children: int
    ) -> list[np.ndarray]:
        """Evolve the best `size` packings and return them in ascending order of cost.

        A child replaces its receiver parent if its cost is no higher. Stops early once a packing
        reaches the lower bound on bin count.
        """
        population = sorted(population, key=self.cost)[:size]
        costs = [self.cost(packing) for packing in population]
        total_length = int(self._lengths.sum())
        num_large_items = int((2 * self._lengths > self._capacity).sum())
        lower_bound = max(-(-total_length // self._capacity), num_large_items)
        for *tournament, donor in self._random.integers(
            len(population), size=(children, 3)
        ).tolist():
            if min(costs)[0] == lower_bound:
                break
            receiver = min(tournament, key=costs.__getitem__)
            child = self.child(population[receiver], population[donor])
            if (cost := self.cost(child)) <= costs[receiver]:
                population[receiver], costs[receiver] = child, cost
        return sorted(population, key=self.cost)
