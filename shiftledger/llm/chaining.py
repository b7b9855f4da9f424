"""Collinear chaining of anchors: runs of seeds shared by a text and one source."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

# A run of seeds: (text position, source position, seed count).
Anchor = tuple[int, int, int]


def chain_anchors(anchors: Sequence[Anchor], gap_budget: int) -> Iterator[list[Anchor]]:
    """Group anchors, sorted by text position, into collinear chains. The highest-scoring chain comes first.

    The gap penalty is the number of words skipped in both texts. An anchor scores the words it spans in
    both, plus a bonus that offsets a gap of `gap_budget` words in each. The penalty separates into one
    term per endpoint, so the best predecessor is a prefix maximum over source positions, which a Fenwick
    tree returns in logarithmic time. A chain is split at any gap longer than twice `gap_budget`.
    """
    ends = [(x + num_seeds - 1, y + num_seeds - 1) for x, y, num_seeds in anchors]
    source_ends = sorted(y for _, y in ends)
    pending = sorted(range(len(anchors)), key=ends.__getitem__, reverse=True)
    tree = _MaxFenwickTree(len(anchors))
    scores, predecessors = [], []
    for x, y, num_seeds in anchors:
        while ends[pending[-1]][0] < x:
            prev = pending.pop()
            tree.offer(
                bisect_left(source_ends, ends[prev][1]),
                (scores[prev] + sum(ends[prev]), prev),
            )
        best_score, index = tree.before(bisect_left(source_ends, y))
        prefix_score = max(best_score - x - y, 0)
        scores.append(prefix_score + 2 * (gap_budget + num_seeds - 1))
        is_linked = (
            prefix_score
            and max(x - ends[index][0], y - ends[index][1]) <= 2 * gap_budget
        )
        predecessors.append(index if is_linked else None)

    visited = set()
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index is not None and index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def count_covered_words(chain: Sequence[Anchor], seed_words: int) -> int:
    """Count the words of the text covered by at least one seed in the chain."""
    covered = prev_end = 0
    for x, _, num_seeds in chain:
        end = x + num_seeds + seed_words - 1
        covered = covered + end - max(x, prev_end)
        prev_end = end
    return covered


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over `(score, index)` entries."""

    _NOTHING = (-math.inf, -1)

    def __init__(self, size: int) -> None:
        self._nodes = [self._NOTHING] * (size + 1)

    def offer(self, position: int, entry: tuple[int, int]) -> None:
        nodes, node = self._nodes, position + 1
        while node < len(nodes) and entry > nodes[node]:
            nodes[node] = entry
            node += node & -node

    def before(self, position: int) -> tuple[float, int]:
        nodes, best = self._nodes, self._NOTHING
        while position:
            if nodes[position] > best:
                best = nodes[position]
            position &= position - 1
        return best
