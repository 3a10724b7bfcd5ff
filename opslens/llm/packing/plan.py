"""Bin packing on a length histogram: pair up large items, then place the rest by best fit.

Pieces of equal length are interchangeable, as are sequences with the same layout, so the planner
handles both in bulk. The plan's size depends only on the capacity, yet it packs exactly as well as
placing every piece of the corpus individually.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of a rank range of equal-length pieces to consecutive sequences.

    Each sequence receives ``per_sequence`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    stop_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Return placements for all pieces, given the count of each length from 1 to ``capacity``."""
    planner = _SequencePlanner(histogram, capacity)
    lengths_desc = sorted(histogram, reverse=True)
    large = [length for length in lengths_desc if 3 * length > capacity]
    for length in large:
        planner.match(
            length,
            [other for other in large if other <= min(length, capacity - length)],
        )
    for length in lengths_desc[len(large) :]:
        planner.fit_best(length)
    return planner.placements


class _SequencePlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._left = dict(histogram)
        self._by_gap: dict[int, list[range]] = defaultdict(list)
        self._opened = 0

    def match(self, length: int, partner_lengths: list[int]) -> None:
        """Pair large pieces with the longest remaining partners. At most two fit in a sequence."""
        for partner in partner_lengths:
            remaining = self._left[length]
            n_pairs = (
                remaining // 2
                if partner == length
                else min(remaining, self._left[partner])
            )
            self._fill(self._open(n_pairs), self._capacity, (length, 1), (partner, 1))
        self._fill(self._open(self._left[length]), self._capacity, (length, 1))

    def fit_best(self, length: int) -> None:
        """Fill the smallest gaps first. A sequence remains the best fit while more pieces fit."""
        for gap in range(length, self._capacity + 1):
            runs = self._by_gap[gap]
            while (remaining := self._left[length]) and (runs or gap == self._capacity):
                per_sequence = min(gap // length, remaining)
                run = runs.pop() if runs else self._open(remaining // per_sequence)
                if unused := run[remaining // per_sequence :]:
                    runs.append(unused)
                self._fill(
                    run[: remaining // per_sequence], gap, (length, per_sequence)
                )

    def _open(self, count: int) -> range:
        self._opened += count
        return range(self._opened - count, self._opened)

    def _fill(self, sequences: range, gap: int, *additions: tuple[int, int]) -> None:
        """Apply ``(length, per_sequence)`` additions to sequences that all have the same gap."""
        if not sequences:
            return
        for length, per_sequence in additions:
            rank = self._histogram[length] - self._left[length]
            count = per_sequence * len(sequences)
            self.placements.append(
                Placement(
                    length,
                    rank,
                    rank + count,
                    sequences.start,
                    per_sequence,
                    self._capacity - gap,
                )
            )
            self._left[length] -= count
            gap -= per_sequence * length
        self._by_gap[gap].append(sequences)
