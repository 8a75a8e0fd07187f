"""Evolve one island of the grouping genetic algorithm between migrations (based on Falkenauer, 1996).

An individual is an array that maps each piece to a bin. Genes are bins rather than pieces: offspring inherit whole
bins, because a well-filled bin only contributes to fitness if its pieces stay together.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

DISPLACED = -1
INJECTED_BINS = 3
DISSOLVED_BINS = 4


@dataclass(frozen=True)
class Island:
    """Evolves bin packings for pieces with the given ``lengths``, which must be sorted in descending order."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, so no result is worse, plus slightly perturbed orders."""
        unassigned = np.full(len(self.lengths), DISPLACED)
        sort_keys = [
            self.lengths,
            *(
                self.lengths
                * self.random.uniform(0.99, 1.01, (size - 1, len(self.lengths)))
            ),
        ]
        return [
            self.best_fit(unassigned, np.argsort(-key, kind="stable"))
            for key in sort_keys
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Return the ``size`` fittest individuals, best first, after generating ``n_children`` offspring.

        Stops early once the bin count reaches its lower bound.
        """
        by_cost = {
            self.cost(bins): bins for bins in sorted(population, key=np.ndarray.tobytes)
        }
        min_bins = -(-int(self.lengths.sum()) // self.capacity)
        for _ in range(n_children):
            costs = sorted(by_cost)[:size]
            if costs[0][0] == min_bins:
                break
            host, donor = (
                by_cost[costs[rank]]
                for rank in sorted(self.random.integers(len(costs), size=2))
            )
            child = (
                self.mutate(host)
                if host is donor or self.random.random() < 0.5
                else self.crossover(host, donor)
            )
            by_cost = {cost: by_cost[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return a cost that prefers fewer bins, then uneven loads, as a nearly empty bin is easiest to eliminate."""
        loads = self._loads(bins)
        return len(loads), -int(loads @ loads)

    def crossover(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's well-filled bins, and repack the host's bins that contain the same pieces."""
        gain = self._loads(donor)[donor] - self._loads(host)[host]
        improved = np.flatnonzero(gain > 0)
        injected = np.isin(
            donor, donor[self._draw(improved, gain[improved], INJECTED_BINS)]
        )
        child = np.where(np.isin(host, host[injected]), DISPLACED, host)
        return self._repair(np.where(injected, donor + host.max() + 1, child))

    def mutate(self, bins: np.ndarray) -> np.ndarray:
        """Empty a few bins, sampled in proportion to their free capacity, and repack their pieces."""
        slack = self.capacity - self._loads(bins)
        unfilled = np.flatnonzero(slack)
        evicted = np.isin(bins, self._draw(unfilled, slack[unfilled], DISSOLVED_BINS))
        return self._repair(np.where(evicted, DISPLACED, bins))

    def best_fit(self, bins: np.ndarray, displaced: np.ndarray) -> np.ndarray:
        """Assign each displaced piece, in order, to the fullest bin it fits in, then renumber bins consecutively."""
        bins, loads = bins.copy(), self._loads(bins)
        slack, n_bins = self.capacity - loads, len(loads)
        open_bins = np.flatnonzero(
            (loads > 0) & (slack >= self.lengths[displaced].min(initial=self.capacity))
        )
        by_slack = sorted(
            zip(slack[open_bins].tolist(), open_bins.tolist(), strict=True)
        )
        for piece, length in zip(
            displaced.tolist(), self.lengths[displaced].tolist(), strict=True
        ):
            if (best_idx := bisect_left(by_slack, (length,))) < len(by_slack):
                remaining, bin_id = by_slack.pop(best_idx)
            else:
                remaining = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            bins[piece] = bin_id
            if remaining > length:
                insort(by_slack, (remaining - length, bin_id))
        return (np.cumsum(np.bincount(bins) > 0) - 1)[bins]

    def _repair(self, bins: np.ndarray) -> np.ndarray:
        """Swap each displaced piece with a shorter one where that fills the bin better, then best-fit the rest."""
        slack = np.append(self.capacity - self._loads(bins), 0)
        candidates = np.flatnonzero(slack[bins])
        for piece in np.flatnonzero(bins == DISPLACED) if len(candidates) else ():
            gain = self.lengths[piece] - self.lengths[candidates]
            gain[gain > slack[bins[candidates]]] = 0
            if gain[best_idx := gain.argmax()] > 0:
                bins[piece], bins[candidates[best_idx]] = (
                    bins[candidates[best_idx]],
                    DISPLACED,
                )
                slack[bins[piece]] -= gain[best_idx]
        return self.best_fit(bins, np.flatnonzero(bins == DISPLACED))

    def _loads(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins + 1, self.lengths)[1:].astype(np.int64)

    def _draw(self, choices: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
        """Sample up to ``count`` choices without replacement, with probability proportional to their weights."""
        return choices[
            np.argsort(self.random.exponential(size=len(choices)) / weights)[:count]
        ]
