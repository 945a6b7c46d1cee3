"""Bin packing of pieces into sequences, planned from a histogram of piece lengths.

The histogram has at most one entry per length up to the capacity, so planning time and plan size
depend on the capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT = 3


class PackingPattern(NamedTuple):
    """A layout of ordered (length, copies) runs shared by ``n_sequences`` sequences."""

    runs: tuple[tuple[int, int], ...]
    n_sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every piece once: exact fills first, then best-fit decreasing."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    inventory = PieceInventory(histogram, capacity)
    patterns, residual = [], {}
    while longest := inventory.longest(capacity):
        if lengths := _take_exact_fill(inventory, longest, capacity):
            copies = Counter(lengths)
            n_repeats = min(
                int(inventory.counts[length]) // n for length, n in copies.items()
            )
            for length, n in copies.items():
                inventory.change(length, -n * n_repeats)
            patterns.append(PackingPattern(tuple(copies.items()), 1 + n_repeats))
        else:
            residual[longest] = int(inventory.counts[longest])
            inventory.change(longest, -residual[longest])
    return patterns + best_fit_decreasing(residual, capacity)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or else to a new one.

    Sequences with the same layout are processed as one group.
    """
    groups: list[tuple[int, PackingPattern]] = [
        (capacity, PackingPattern((), sum(histogram.values())))
    ]
    for length in sorted(histogram, reverse=True):
        n_remaining = histogram[length]
        while n_remaining:
            free_space, (runs, n_open) = groups.pop(bisect_left(groups, (length,)))
            copies = min(free_space // length, n_remaining)
            n_filled = min(n_open, n_remaining // copies)
            n_remaining -= copies * n_filled
            insort(
                groups,
                (
                    free_space - copies * length,
                    PackingPattern((*runs, (length, copies)), n_filled),
                ),
            )
            if n_filled < n_open:
                insort(groups, (free_space, PackingPattern(runs, n_open - n_filled)))
    return [pattern for _, pattern in groups if pattern.runs]


class PieceInventory:
    """Tracks unassigned pieces, with a subset-sum index over combinations of up to three.

    ``ways[k, total]`` counts the combinations of ``k`` pieces that sum to ``total``. No combination
    needs more than three pieces of one length, so at most three of each length are indexed.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, n_pieces in histogram.items():
            self.change(length, n_pieces)

    def change(self, length: int, delta: int) -> None:
        """Adjust the count of pieces of one length by ``delta`` and update the index."""
        n_indexed = min(self.counts[length], MAX_COMPLEMENT)
        self.counts[length] += delta
        index_delta = min(self.counts[length], MAX_COMPLEMENT) - n_indexed
        for _ in range(index_delta):
            for k in range(MAX_COMPLEMENT, 0, -1):
                self.ways[k, length:] += self.ways[k - 1, :-length]
        for _ in range(-index_delta):
            for k in range(1, MAX_COMPLEMENT + 1):
                self.ways[k, length:] -= self.ways[k - 1, :-length]

    def longest(self, limit: int) -> int:
        """Return the largest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: max(limit, 0) + 1]).max(initial=0))

    def take_complement(self, gap: int) -> list[int] | None:
        """Remove and return the fewest pieces that sum to ``gap``, or None if three are not enough.

        The most even split is chosen, which saves the short pieces for the gaps that need them.
        """
        subset_sizes = np.flatnonzero(self.ways[:, gap])
        if not len(subset_sizes):
            return None
        selected = []
        for k in range(subset_sizes[0], 0, -1):
            candidates = np.flatnonzero(
                (self.counts[: gap + 1] > 0) & (self.ways[k - 1, gap::-1] > 0)
            )
            for length in candidates[candidates * k >= gap].tolist():
                self.change(length, -1)
                if self.ways[k - 1, gap - length]:
                    break
                self.change(length, 1)
            selected.append(length)
            gap -= length
        return selected


def _take_exact_fill(
    inventory: PieceInventory, first_length: int, capacity: int
) -> list[int]:
    """Remove and return pieces that exactly fill a sequence, starting with ``first_length``.

    While three pieces cannot fill the gap, add the longest piece that takes up at most half of it.
    If no exact fill is found, restore the inventory and return an empty list.
    """
    selected, length, gap = [], first_length, capacity
    while length:
        inventory.change(length, -1)
        selected.append(length)
        gap -= length
        if (complement := inventory.take_complement(gap)) is not None:
            return selected + complement
        length = inventory.longest(gap // 2)
    for length in selected:
        inventory.change(length, 1)
    return []
