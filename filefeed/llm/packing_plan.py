"""Compute a sequence packing plan from a histogram of piece lengths.

The histogram has one count per length, up to the capacity. Neither it nor the plan grows with the
number of pieces, because each pattern is repeated until one of its lengths is exhausted.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_PARTS = 3


class Pattern(NamedTuple):
    """Piece counts by length (``pieces``) for one sequence, repeated ``sequences`` times."""

    sequences: int
    pieces: Counter[int]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns covering every piece: exact fits first, then best-fit decreasing.

    When short pieces are scarce, filling gaps with triples and pairs can exhaust those needed
    later. Unless a plan reaches the lower bound on the sequence count, planning is retried with
    fewer pieces per gap and the best plan is returned.
    """
    total_tokens = sum(length * count for length, count in histogram.items())
    plans = []
    for max_parts in range(_MAX_PARTS, 0, -1):
        plans.append(_build_plan(histogram, capacity, max_parts))
        if (_count_sequences(plans[-1]) - 1) * capacity < total_tokens:
            break
    return min(plans, key=_count_sequences)


def _count_sequences(plan: list[Pattern]) -> int:
    return sum(pattern.sequences for pattern in plan)


def _build_plan(
    histogram: Mapping[int, int], capacity: int, max_parts: int
) -> list[Pattern]:
    inventory = _PieceInventory(histogram, capacity)
    exact_patterns, residuals = [], Counter()
    while longest := inventory.longest(capacity, Counter()):
        if pieces := _fill_exactly(inventory, longest, capacity, max_parts):
            exact_patterns.append(Pattern(inventory.take(pieces), pieces))
        else:
            residuals[longest] = inventory.take(Counter([longest]))
    return exact_patterns + _best_fit_decreasing(residuals, capacity)


class _PieceInventory:
    """The available pieces, indexed by the sums of one, two and three of their lengths.

    ``sums[num_parts][total]`` counts the ordered tuples of ``num_parts`` available lengths that sum
    to ``total``, so checking a gap for a candidate exact fit takes a single lookup.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = Counter(histogram)
        self.sums = np.zeros((_MAX_PARTS + 1, capacity + 1), np.int64)
        self.sums[0, 0] = 1
        for length in +self.counts:
            self._index(length, 1)

    def longest(self, limit: int, selected: Counter[int]) -> int:
        """Return the longest length up to ``limit`` still available after ``selected``, or 0."""
        lengths = np.flatnonzero(self.sums[1, : limit + 1])[::-1]
        return next(
            (
                int(length)
                for length in lengths
                if self.counts[length] > selected[length]
            ),
            0,
        )

    def complete(
        self, selected: Counter[int], gap: int, num_parts: int
    ) -> Counter[int] | None:
        """Return ``selected`` plus ``num_parts`` pieces that exactly fill ``gap``, or ``None``.

        Prefers balanced lengths to preserve the short pieces, which later gaps need most.
        """
        if not num_parts:
            return selected
        candidates = np.flatnonzero(
            self.sums[1, : gap + 1] * self.sums[num_parts - 1, gap::-1]
        )
        for length in map(int, candidates[candidates * num_parts >= gap]):
            if self.counts[length] > selected[length]:
                if exact_fit := self.complete(
                    selected + Counter([length]), gap - length, num_parts - 1
                ):
                    return exact_fit
        return None

    def take(self, pieces: Counter[int]) -> int:
        """Remove ``pieces`` from the inventory as many times as possible and return that count."""
        repetitions = min(
            self.counts[length] // copies for length, copies in pieces.items()
        )
        for length, copies in pieces.items():
            self.counts[length] -= repetitions * copies
            if not self.counts[length]:
                self._index(length, -1)
        return repetitions

    def _index(self, length: int, sign: int) -> None:
        """Add a length to the index (``sign=1``) or remove it (``sign=-1``).

        ``sums[k]`` holds the coefficients of the k-th power of a polynomial with one term per
        length, so it can be updated by binomial expansion.
        """
        for num_parts in range(_MAX_PARTS, 0, -1):
            coefficient = 1
            for copies in range(1, num_parts + 1):
                coefficient = coefficient * sign * (num_parts - copies + 1) // copies
                shift = copies * length
                self.sums[num_parts, shift:] += (
                    coefficient * self.sums[num_parts - copies, :-shift]
                )


def _fill_exactly(
    inventory: _PieceInventory, first_length: int, capacity: int, max_parts: int
) -> Counter[int] | None:
    """Return pieces that exactly fill a sequence, starting from ``first_length``, or ``None``.

    Greedily adds long pieces until at most ``max_parts`` pieces can fill the remaining gap. With
    ``max_parts=1`` only exact pairs are formed, which never increases the optimal sequence count.
    """
    selected = Counter([first_length])
    gap = capacity - first_length
    while gap:
        for num_parts in range(1, max_parts + 1):
            if inventory.sums[num_parts, gap] and (
                exact_fit := inventory.complete(selected, gap, num_parts)
            ):
                return exact_fit
        if max_parts == 1 or not (length := inventory.longest(gap, selected)):
            return None
        # Add copies in bulk: three pieces cannot fill a gap over three times the longest length.
        copies = min(
            max(gap // length - _MAX_PARTS, 1),
            inventory.counts[length] - selected[length],
        )
        selected[length] += copies
        gap -= copies * length
    return selected


def _best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Run best-fit decreasing bin packing, processing identical sequences as a batch."""

    def free_space(pattern: Pattern) -> int:
        return capacity - sum(
            length * copies for length, copies in pattern.pieces.items()
        )

    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(patterns, length, key=free_space)
            best = (
                patterns.pop(best_idx)
                if best_idx < len(patterns)
                else Pattern(remaining, Counter())
            )
            copies = min(free_space(best) // length, remaining)
            num_sequences = min(best.sequences, remaining // copies)
            remaining -= num_sequences * copies
            insort(
                patterns,
                Pattern(num_sequences, best.pieces + Counter({length: copies})),
                key=free_space,
            )
            if best.pieces and num_sequences < best.sequences:
                insort(
                    patterns,
                    Pattern(best.sequences - num_sequences, best.pieces),
                    key=free_space,
                )
    return patterns
