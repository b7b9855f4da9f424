"""Compute a bin-packing plan for any number of pieces from a histogram of their lengths.

At most two pieces longer than a third of the capacity fit in a sequence, so placing them is a matching
problem: the longest remaining piece is paired with the longest one that fits. Smaller pieces then use
best-fit decreasing: longest first, each into the smallest gap that fits it, or else into a new sequence.

Sequences with identical layouts are handled as one run. Every length adds at most three runs, and every
fill at least halves a run's gap, so the plan has on the order of `capacity * log(capacity)` entries.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """The placement of the pieces of one length whose rank within that length is in `[first_rank, end_rank)`.

    They fill consecutive sequences from `first_sequence`, with `per_sequence` in each, starting at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    first_offset: int
    per_sequence: int


class _SequenceRun(NamedTuple):
    gap: int
    first_sequence: int
    sequences: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Place `counts[length]` pieces of each length. Raises `ValueError` for a length outside 1 to `capacity`."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"pieces must hold from 1 to {capacity} tokens")
    planner = _PackingPlanner(counts, capacity)
    planner.match_large(sorted(length for length in counts if 3 * length > capacity))
    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        planner.fit_small(length)
    return planner.placements


class _PackingPlanner:
    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._counts = counts
        self._left = Counter(counts)
        self._capacity = capacity
        self._runs: list[_SequenceRun] = []
        self._opened = 0

    def match_large(self, lengths: list[int]) -> None:
        while lengths := [length for length in lengths if self._left[length]]:
            longest = lengths[-1]
            candidates = lengths if self._left[longest] > 1 else lengths[:-1]
            matched_lengths = [
                longest,
                *candidates[: bisect_right(candidates, self._capacity - longest)][-1:],
            ]
            run = self._open(
                min(
                    self._left[length] // matched_lengths.count(length)
                    for length in matched_lengths
                )
            )
            for length in matched_lengths:
                run = self._fill(run, length, 1)
            insort(self._runs, run)

    def fit_small(self, length: int) -> None:
        while remaining := self._left[length]:
            best_fit_index = bisect_left(self._runs, (length,))
            if best_fit_index < len(self._runs):
                run = self._runs.pop(best_fit_index)
            else:
                run = self._open(max(remaining // (self._capacity // length), 1))
            # A sequence that receives a piece stays the best fit for the next one until it runs out of space.
            per_sequence = min(run.gap // length, remaining)
            n_used = min(run.sequences, remaining // per_sequence)
            insort(
                self._runs,
                self._fill(run._replace(sequences=n_used), length, per_sequence),
            )
            if n_used < run.sequences:
                insort(
                    self._runs,
                    _SequenceRun(
                        run.gap, run.first_sequence + n_used, run.sequences - n_used
                    ),
                )

    def _open(self, n_sequences: int) -> _SequenceRun:
        self._opened += n_sequences
        return _SequenceRun(self._capacity, self._opened - n_sequences, n_sequences)

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self._counts[length] - self._left[length]
        n_pieces = run.sequences * per_sequence
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(
                length, rank, rank + n_pieces, run.first_sequence, offset, per_sequence
            )
        )
        self._left[length] -= n_pieces
        return run._replace(gap=run.gap - length * per_sequence)
