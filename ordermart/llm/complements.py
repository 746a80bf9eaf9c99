"""Plan sequence packing by matching exact complements first, then using best-fit decreasing for the rest.

The planner works on a histogram of piece lengths and applies each pattern in bulk, as many times as the
counts allow. Runtime and plan size depend on the sequence capacity, not on the number of pieces.
"""

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout with ``pieces[length]`` pieces of each length, repeated ``sequences`` times."""

    pieces: Counter
    sequences: int


class _UnplacedPieces:
    """Counts of unplaced pieces, with lookup tables for sums of one, two and three available lengths.

    Each table is indexed by the sum and stores the number of ordered ways to reach it.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.singles = (counts > 0).astype(np.int64)
        self.pairs = np.convolve(self.singles, self.singles)[: len(counts)]
        self.triples = np.convolve(self.pairs, self.singles)[: len(counts)]

    def take(self, length: int, num_pieces: int) -> None:
        """Consume pieces of ``length``. Once none remain, remove that length's contribution to the sum tables."""
        self.counts[length] -= num_pieces
        if self.counts[length]:
            return
        one_hot = np.zeros_like(self.singles)
        one_hot[length], self.singles[length] = 1, 0
        self.pairs -= _shift_right(2 * self.singles + one_hot, length)
        self.triples -= _shift_right(
            3 * self.pairs + _shift_right(3 * self.singles + one_hot, length), length
        )

    def filling(self, longest: int, capacity: int) -> Counter | None:
        """Return pieces that fill a sequence exactly, starting with one of length ``longest``, or None if not found.

        Greedily add the longest pieces that fit until at most three more can close the gap. A piece longer than
        half the capacity needs its own sequence anyway, so its best fit is returned even if a gap remains.
        """
        selected = Counter()
        available = self.counts.copy()
        gap = capacity
        length, num_pieces = longest, 1
        while True:
            selected[length] += num_pieces
            available[length] -= num_pieces
            gap -= length * num_pieces
            if (complement := self._complement(gap, available)) is not None:
                return selected + Counter(complement)
            candidate_lengths = np.flatnonzero(available[:gap])
            if not len(candidate_lengths):
                return selected if 2 * longest > capacity else None
            length = int(candidate_lengths[-1])
            num_pieces = min(int(available[length]), max(1, gap // length - 3))

    def _complement(self, gap: int, available: np.ndarray) -> tuple[int, ...] | None:
        if gap == 0:
            return ()
        if self.singles[gap] and available[gap]:
            return (gap,)
        if self.pairs[gap] and (pair := _find_balanced_pair(gap, available)):
            return pair
        if self.triples[gap]:
            candidate_lengths = np.flatnonzero(available[: gap // 3 + 1])[::-1]
            for length in candidate_lengths[
                self.pairs[gap - candidate_lengths] > 0
            ].tolist():
                available[length] -= 1
                pair = _find_balanced_pair(gap - length, available)
                available[length] += 1
                if pair:
                    return length, *pair
        return None


def _shift_right(table: np.ndarray, offset: int) -> np.ndarray:
    return np.concatenate([np.zeros(offset, table.dtype), table[: len(table) - offset]])


def _find_balanced_pair(total: int, available: np.ndarray) -> tuple[int, int] | None:
    """Find the most balanced pair of lengths summing to ``total``, saving short pieces for the final gaps."""
    shorter_lengths = np.flatnonzero(available[: total // 2 + 1])
    candidates = shorter_lengths[
        available[total - shorter_lengths] > (2 * shorter_lengths == total)
    ]
    return (
        (int(candidates[-1]), total - int(candidates[-1])) if len(candidates) else None
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[length]`` pieces of each length from 1 to ``capacity``."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    unplaced = _UnplacedPieces(counts)
    patterns = []
    residuals = {}
    for longest in sorted(histogram, reverse=True):
        while counts[longest] and (pieces := unplaced.filling(longest, capacity)):
            num_sequences = min(
                int(counts[length]) // per_sequence
                for length, per_sequence in pieces.items()
            )
            patterns.append(PackingPattern(pieces, num_sequences))
            for length, per_sequence in pieces.items():
                unplaced.take(length, per_sequence * num_sequences)
        if counts[longest]:
            residuals[longest] = int(counts[longest])
            unplaced.take(longest, residuals[longest])
    return patterns + _best_fit_decreasing(residuals, capacity)


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing, batching sequences with identical contents."""
    by_gap: list[tuple[int, PackingPattern]] = []

    def insert_pattern(gap: int, pattern: PackingPattern) -> None:
        bisect.insort(by_gap, (gap, pattern), key=lambda entry: entry[0])

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect.bisect_left(by_gap, length, key=lambda entry: entry[0])
            gap, pattern = (
                by_gap.pop(best_index)
                if best_index < len(by_gap)
                else (capacity, PackingPattern(Counter(), remaining))
            )
            per_sequence = min(gap // length, remaining)
            num_sequences = min(pattern.sequences, remaining // per_sequence)
            insert_pattern(
                gap - per_sequence * length,
                PackingPattern(
                    pattern.pieces + Counter({length: per_sequence}), num_sequences
                ),
            )
            if pattern.pieces and num_sequences < pattern.sequences:
                insert_pattern(
                    gap,
                    PackingPattern(pattern.pieces, pattern.sequences - num_sequences),
                )
            remaining -= per_sequence * num_sequences
    return [pattern for _, pattern in by_gap]
