"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

A plan is a list of patterns, each with the number of sequences that use it. Every step repeats a
pattern as often as the counts allow, which nearly exhausts one of its lengths. Plan size and
planning time therefore depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_PARTS = 3


class PackingPattern(NamedTuple):
    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Fill sequences exactly, longest pieces first, then pack the rest by best-fit decreasing."""
    unplaced = _UnplacedPieces(counts, capacity)
    exact_patterns, residual_counts = [], {}
    for max_length in sorted(counts, reverse=True):
        while unplaced.counts[max_length]:
            if lengths := unplaced.exact_fill(max_length):
                exact_patterns.append(
                    PackingPattern(lengths, unplaced.take_all(lengths))
                )
            else:
                # Reserve the pieces that best fit would pack with this length. Otherwise shorter
                # patterns would consume them and leave these sequences half empty.
                lengths = unplaced.greedy_fill(max_length)
                repeats = unplaced.take_all(lengths)
                for length in lengths:
                    residual_counts[length] = residual_counts.get(length, 0) + repeats
    return exact_patterns + best_fit_decreasing(residual_counts, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place pieces, longest first, where they leave the least free space, batching equal lengths."""
    # Sorted by free space. The last entry represents all the sequences that are still empty.
    bins = [(capacity, PackingPattern((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, (lengths, repeats) = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    PackingPattern(lengths + (length,) * per_sequence, n_filled),
                ),
            )
            if n_filled < repeats:
                insort(bins, (free_space, PackingPattern(lengths, repeats - n_filled)))
            remaining -= per_sequence * n_filled
    return [pattern for _, pattern in bins if pattern.lengths]


class _UnplacedPieces:
    """Counts of unplaced pieces by length, with a subset-sum index for up to three pieces."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._capacity = capacity
        # `_ways[n_parts, total]` counts the multisets of `n_parts` available lengths with that sum.
        self._ways = np.zeros((MAX_PARTS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.counts[length] = count
            for n_parts in range(1, MAX_PARTS + 1):
                self._ways[n_parts, length:] += self._ways[n_parts - 1, :-length]

    def exact_fill(self, max_length: int) -> tuple[int, ...] | None:
        """Return lengths that fill a sequence exactly, or None if no combination is found.

        Uses the shortest prefix of the greedy fill that the subset-sum index can complete.
        """
        greedy_lengths = self.greedy_fill(max_length)
        free_space = self._capacity
        for prefix_size, length in enumerate(greedy_lengths, 1):
            free_space -= length
            for n_parts in range(MAX_PARTS + 1):
                for complement in self._complements(free_space, n_parts, shortest=1):
                    lengths = greedy_lengths[:prefix_size] + complement
                    if self._repeats(lengths):
                        return lengths
        return None

    def greedy_fill(self, max_length: int) -> tuple[int, ...]:
        """Build a pattern by repeatedly choosing the longest piece that fits, up to `max_length`."""
        lengths, free_space = (), self._capacity
        while len(
            candidates := np.flatnonzero(self.counts[: min(free_space, max_length) + 1])
        ):
            length = int(candidates[-1])
            count = min(free_space // length, int(self.counts[length]))
            lengths = lengths + (length,) * count
            free_space = free_space - count * length
            max_length = length - 1
        return lengths

    def take_all(self, lengths: tuple[int, ...]) -> int:
        """Consume pieces for as many repeats of the pattern as possible and return that number."""
        repeats = self._repeats(lengths)
        for length, count in Counter(lengths).items():
            self.counts[length] -= count * repeats
            if not self.counts[length]:
                for n_parts in range(MAX_PARTS, 0, -1):
                    self._ways[n_parts, length:] -= self._ways[n_parts - 1, :-length]
        return repeats

    def _repeats(self, lengths: tuple[int, ...]) -> int:
        return min(
            int(self.counts[length]) // count
            for length, count in Counter(lengths).items()
        )

    def _complements(
        self, free_space: int, n_parts: int, shortest: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield combinations of `n_parts` lengths that sum to `free_space`, most balanced first.

        This order saves the short pieces for gaps that only they can fill.
        """
        if not self._ways[n_parts, free_space]:
            return
        if n_parts == 0:
            yield ()
            return
        candidates = np.arange(free_space // n_parts, shortest - 1, -1)
        feasible = (self.counts[candidates] > 0) & (
            self._ways[n_parts - 1, free_space - candidates] > 0
        )
        for length in candidates[feasible].tolist():
            for other_lengths in self._complements(
                free_space - length, n_parts - 1, length
            ):
                yield (*other_lengths, length)
