"""Find word pairs at edit distance 1 using banded dynamic programming over a sorted list.

Each query word is compared with the candidate words of its list in order. The edit distance matrix has
one row per candidate character, and only the three cells around the diagonal can be below 2. Rows for
the prefix shared with the previous candidate are reused. Once a row has no cell below 2, all candidates
with that prefix are pruned. The scan is vectorized across queries and advances one row at a time.
"""

from __future__ import annotations

from itertools import product

import numpy as np

from shiftledger.llm.words import counts_to_offsets, offsets_to_group_ids, concat_ranges

# End-of-word sentinel, which ensures that no word is a prefix of another.
_END = -1
# All possible rows of the band. Edit distances are capped at 2.
_DP_ROWS = list(product(range(3), repeat=3))
_DP_CELLS = np.array(_DP_ROWS)
_FIRST_ROW = _DP_ROWS.index((2, 0, 1))
_DEAD_ROW = _DP_ROWS.index((2, 2, 2))


def _next_dp_row(row: tuple[int, ...], mismatches: tuple[int, ...]) -> int:
    cells = [2]
    for diagonal, above, substitution_cost in zip(
        row, (*row[1:], 2), mismatches, strict=True
    ):
        cells.append(min(diagonal + substitution_cost, above + 1, cells[-1] + 1, 2))
    return _DP_ROWS.index(tuple(cells[1:]))


# Transition table, indexed by the previous row and a bitmask of which of the band's three query characters mismatch.
_DP_TRANSITIONS = np.array(
    [
        [_next_dp_row(row, mismatches) for mismatches in product((0, 1), repeat=3)]
        for row in _DP_ROWS
    ],
    np.uint8,
)


def find_single_edit_pairs(
    words: list[str], list_offsets: np.ndarray, is_query: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return `(query_idx, candidate_idx, is_append)` for all pairs at edit distance 1 within the same list.

    `is_append` marks pairs whose edit appends a character to the query. `list_offsets` delimits the lists.
    Each must be sorted and deduplicated, with words as long as its queries or one character longer.
    """
    lengths = np.array([len(word) + 1 for word in words])
    word_offsets = counts_to_offsets(lengths)
    chars = np.full(word_offsets[-1] + 2, _END, np.int32)
    chars[concat_ranges(word_offsets[:-1], lengths - 1)] = np.frombuffer(
        "".join(words).encode("utf-32-le"), "<i4"
    )
    prefix_lengths = _common_prefix_lengths(chars, word_offsets, list_offsets)
    skip_pointers = _build_skip_pointers(prefix_lengths, word_offsets)

    query_idx = np.flatnonzero(is_query)
    list_ids = offsets_to_group_ids(list_offsets)[query_idx]
    candidate_idx = list_offsets[list_ids]
    list_end = list_offsets[list_ids + 1]
    depth = np.zeros_like(query_idx)
    # Each query stores its DP rows up to the current depth, which can exceed its length by two.
    rows = np.full(word_offsets[-1] + 2 * len(words), _FIRST_ROW, np.uint8)
    row_offsets = word_offsets[:-1] + 2 * np.arange(len(words))
    pairs = [(query_idx[:0], query_idx[:0], is_query[:0])]
    while len(query_idx):
        candidate_pos, query_pos, prev_row_idx = (
            word_offsets[candidate_idx] + depth,
            word_offsets[query_idx] + depth,
            row_offsets[query_idx] + depth,
        )
        char = chars[candidate_pos]
        left, centre, right = (
            (chars[query_pos + shift] != char).view(np.uint8) for shift in (-1, 0, 1)
        )
        row = rows[prev_row_idx + 1] = _DP_TRANSITIONS[
            rows[prev_row_idx], 4 * left + 2 * centre + right
        ]

        finished = np.flatnonzero(char == _END)
        if len(finished):
            matched = finished[
                _DP_CELLS[
                    row[finished],
                    1 + lengths[query_idx[finished]] - lengths[candidate_idx[finished]],
                ]
                == 1
            ]
            is_append = (
                _DP_CELLS[
                    rows[
                        row_offsets[query_idx[matched]]
                        + lengths[query_idx[matched]]
                        - 1
                    ],
                    1,
                ]
                == 0
            )
            pairs.append((query_idx[matched], candidate_idx[matched], is_append))

        should_advance = (char == _END) | (row == _DEAD_ROW)
        candidate_idx = np.where(
            should_advance, skip_pointers[candidate_pos], candidate_idx
        )
        depth = np.where(should_advance, prefix_lengths[candidate_idx], depth + 1)
        if not (is_active := candidate_idx < list_end).all():
            query_idx = query_idx[is_active]
            candidate_idx = candidate_idx[is_active]
            list_end = list_end[is_active]
            depth = depth[is_active]
    return tuple(map(np.concatenate, zip(*pairs, strict=True)))


def _common_prefix_lengths(
    chars: np.ndarray, word_offsets: np.ndarray, list_offsets: np.ndarray
) -> np.ndarray:
    """Return each word's longest common prefix length with the previous word in its list, plus a trailing 0."""
    lengths = np.diff(word_offsets)
    depth = concat_ranges(np.zeros_like(lengths), lengths)
    positions = np.arange(word_offsets[-1])
    is_mismatch = (
        chars[positions] != chars[positions - np.repeat(np.roll(lengths, 1), lengths)]
    )
    prefix_lengths = np.append(
        np.minimum.reduceat(
            np.where(is_mismatch, depth, word_offsets[-1]), word_offsets[:-1]
        ),
        0,
    )
    prefix_lengths[list_offsets] = 0
    return prefix_lengths


def _build_skip_pointers(
    prefix_lengths: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Map each character past a word's common prefix to the next word that lacks the prefix ending at that character."""
    lengths = np.diff(word_offsets)
    skip_pointers = np.zeros(word_offsets[-1], np.int64)
    for depth in range(lengths.max()):
        branches = np.flatnonzero(prefix_lengths <= depth)
        is_long_enough = lengths[branches[:-1]] > depth
        skip_pointers[word_offsets[branches[:-1][is_long_enough]] + depth] = branches[
            1:
        ][is_long_enough]
    return skip_pointers
