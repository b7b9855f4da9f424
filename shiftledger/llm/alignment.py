"""Word-level alignment of a text to its source along a chain of anchors.

An alignment is a path of exact matches; the words between consecutive matches are edits. A path is
extended only as far as its outermost matches outscore the edits needed to reach them. This keeps a
shared run from extending over original text to a chance match on a common word such as "the".
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from shiftledger.llm.chaining import Anchor
from shiftledger.llm.passage_rules import PassageRules

# Score per matching word, in edits. A common word only offsets the one edit minimally needed to reach it.
WORD_WORTH, COMMON_WORD_WORTH = 3.5, 1.0
# A word is common if it recurs within COMMON_WITHIN words in either text, unless its match has TELLING_RUN+ words.
COMMON_WITHIN, TELLING_RUN = 64, 3
# X-drop threshold: stop extending a path once its score falls this many edits below the best score.
X_DROP_EDITS = 5
# Maximum gap, in unaligned words, across which two paths of a chain are merged.
MAX_GAP_WORDS = 12

# An exact match: (text position, source position, length in words).
Match = tuple[int, int, int]


class Alignment(NamedTuple):
    """A word range in a text, the matching range in the source, and the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def align_chain(
    words: list[int], source: list[int], chain: Sequence[Anchor], rules: PassageRules
) -> list[Alignment]:
    """Return the aligned passages along a chain. Each word lies in a span of at least the minimum length and identity."""
    passages = [
        passage
        for path in _extend_anchors(words, source, chain)
        for passage in _extract_passages(path, rules)
    ]
    # In repetitive text, a path can follow another diagonal and miss a long run.
    for x, y, num_seeds in chain:
        size = num_seeds + rules.sure_run - 1
        if size >= rules.min_words and not any(
            passage.start <= x and x + size <= passage.end for passage in passages
        ):
            passages += _extract_passages(
                _extend_path(words, source, x, y, x + size, y + size), rules
            )
    return passages


def _extend_anchors(
    words: list[int], source: list[int], chain: Sequence[Anchor]
) -> list[list[Match]]:
    """Extend each anchor in both directions, skipping anchors that the previous path has already reached."""
    size, source_size = len(words), len(source)
    reversed_texts = words[::-1], source[::-1]
    paths: list[list[Match]] = []
    end = source_end = prev_score = 0
    for x, y, _ in chain:
        if x < end or y < source_end or words[x] != source[y]:
            continue
        backward_path = _extend_path(
            *reversed_texts,
            size - x,
            source_size - y,
            size - end,
            source_size - source_end,
        )
        path = [
            (size - i - n, source_size - j - n, n)
            for i, j, n in reversed(backward_path)
        ]
        path += _extend_path(words, source, x, y, size, source_size)
        gap = path[0][0] - end
        score = sum(_score_match(words, source, *match) for match in path)
        if (
            paths
            and gap <= MAX_GAP_WORDS
            and max(gap, path[0][1] - source_end) < min(prev_score, score)
        ):
            paths[-1] += path
        else:
            paths.append(path)
        end = path[-1][0] + path[-1][2]
        source_end = path[-1][1] + path[-1][2]
        prev_score = score
    return paths


def _extend_path(
    words: list[int], source: list[int], x: int, y: int, end: int, source_end: int
) -> list[Match]:
    """Return the path from `(x, y)` that maximizes match score minus edit count.

    For each successive edit count, this tracks the furthest-reaching point on each diagonal
    (Zhang et al., "A greedy algorithm for aligning DNA sequences", 2000).
    """
    best_score, best_trace = 0.0, ()
    frontier = {y - x: (x, 0.0, ())}
    while frontier:
        next_frontier: dict[int, tuple] = {}
        for diagonal, (start, score, trace) in frontier.items():
            i, limit = start, min(end, source_end - diagonal)
            while i < limit and words[i] == source[i + diagonal]:
                i += 1
            if i > start:
                match = (start, start + diagonal, i - start)
                score = score + _score_match(words, source, *match)
                trace = (trace, match)
                if score > best_score:
                    best_score, best_trace = score, trace
            if i < limit and score > best_score - X_DROP_EDITS:
                for next_diagonal, next_pos in (
                    (diagonal, i + 1),
                    (diagonal - 1, i + 1),
                    (diagonal + 1, i),
                ):
                    current = next_frontier.get(next_diagonal)
                    if (
                        current is None
                        or next_pos > current[0]
                        or (next_pos == current[0] and score - 1 > current[1])
                    ):
                        next_frontier[next_diagonal] = (next_pos, score - 1, trace)
        frontier = next_frontier
    path = []
    while best_trace:
        best_trace, match = best_trace
        path.append(match)
    return path[::-1]


def _score_match(
    words: list[int], source: list[int], x: int, y: int, size: int
) -> float:
    if size >= TELLING_RUN:
        return WORD_WORTH * size
    context = words[max(x - COMMON_WITHIN, 0) : x + COMMON_WITHIN]
    context += source[max(y - COMMON_WITHIN, 0) : y + COMMON_WITHIN]
    return sum(
        COMMON_WORD_WORTH if context.count(word) > 2 else WORD_WORTH
        for word in words[x : x + size]
    )


def _extract_passages(path: list[Match], rules: PassageRules) -> Iterator[Alignment]:
    """Yield the union of all match-to-match spans that meet the minimum length and identity.

    Each word consumed in either text scores one point, and the edit penalty is set so that a span at the
    minimum identity scores zero. The longest span ending at a match starts at the first match whose
    cumulative net cost is at least the net cost at the span's end.
    """
    edit_penalty = 2 / (1 - rules.min_identity)
    edits = list(
        accumulate(
            (max(i - x, j - y) - n for (x, y, n), (i, j, _) in pairwise(path)),
            initial=0,
        )
    )
    net_costs = [
        round(edit_penalty * num_edits - x - y, 6)
        for (x, y, _), num_edits in zip(path, edits)
    ]
    running_max_costs = list(accumulate(net_costs, max))
    spans: list[tuple[int, int]] = []
    for last, (x, _, size) in enumerate(path):
        first = bisect_left(running_max_costs, net_costs[last] - 2 * size)
        if x + size - path[first][0] >= rules.min_words:
            while spans and spans[-1][1] >= first:
                first = min(first, spans.pop()[0])
            spans.append((first, last))
    for first, last in spans:
        (start, source_start, _), (x, y, size) = path[first], path[last]
        yield Alignment(
            start, x + size, source_start, y + size, edits[last] - edits[first]
        )
