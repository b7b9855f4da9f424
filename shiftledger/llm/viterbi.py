"""Viterbi segmentation of a word into vocabulary pieces, in one pass of an Aho-Corasick automaton.

At each character, the automaton follows its output links to list every piece that ends there, and
each match relaxes the best score for that position. For a unigram model, a path's score is simply
the sum of its pieces' log-probabilities.

In a byte-pair encoding (BPE) model, scores are merge priorities, so maximizing their sum does not give
the encoding. However, a sequence of pieces is the BPE encoding of its text if and only if every adjacent
pair, encoded on its own, yields the same two pieces. BPE transitions are therefore restricted to such
pairs, which leaves one path to each position: the one the model would produce.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import ahocorasick

MAX_REMEMBERED_STEPS = 1 << 19
_NO_PIECE = -1


class Segmenter:
    """Segments words into piece ids.

    Args:
        ids, scores: The id and the score of each piece.
        byte_pair: Whether the scores are merge priorities rather than log-probabilities.
        byte_ids: The byte-fallback ids for out-of-vocabulary characters, if the model has them.
        unknown_id: The id for a run of out-of-vocabulary characters when there is no byte fallback.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        byte_pair: bool,
        byte_ids: Sequence[int],
        unknown_id: int,
    ) -> None:
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("every character of a piece must be a piece itself")
        self._scores = scores
        self._byte_pair = byte_pair
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id
        self._spellings = {piece_id: piece for piece, piece_id in ids.items()} | {
            _NO_PIECE: ""
        }
        self._remembered_steps = 0
        self._automaton = ahocorasick.Automaton()
        for piece, piece_id in ids.items():
            # The dict caches which pieces this one may follow.
            self._automaton.add_word(piece, (piece_id, len(piece), scores[piece], {}))
        self._automaton.make_automaton()

    def split(self, word: str) -> list[int]:
        """Return the word's piece ids. Ties go to the path with the longer last piece."""
        # Entry i describes the best path up to and including character i; the extra last entry is a sentinel
        # for the empty path. No piece spans an unknown character, so paths restart after one.
        last_piece_ids = [_NO_PIECE] * (len(word) + 1)
        best_scores = [0.0] * (len(word) + 1)
        byte_pair = self._byte_pair
        for end, (piece_id, length, score, transition_cache) in self._automaton.iter(
            word
        ):
            if last_piece_ids[end] != _NO_PIECE and (
                byte_pair or best_scores[end - length] + score <= best_scores[end]
            ):
                continue
            if byte_pair:
                previous_id = last_piece_ids[end - length]
                is_allowed = transition_cache.get(previous_id)
                if is_allowed is None:
                    is_allowed = transition_cache[previous_id] = self._stay_apart(
                        previous_id, piece_id
                    )
                if not is_allowed:
                    continue
            last_piece_ids[end], best_scores[end] = (
                piece_id,
                best_scores[end - length] + score,
            )
        return self._trace_back(word, last_piece_ids)

    def _trace_back(self, word: str, last_piece_ids: list[int]) -> list[int]:
        ids, end = [], len(word) - 1
        while end >= 0:
            piece_id = last_piece_ids[end]
            if piece_id != _NO_PIECE:
                ids.append(piece_id)
                end -= len(self._spellings[piece_id])
                continue
            if self._byte_ids:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
            end -= 1
        return ids[::-1]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE-encoding the concatenation of two pieces yields the same two pieces."""
        self._remembered_steps += 1
        if self._remembered_steps > MAX_REMEMBERED_STEPS:
            self._remembered_steps = 0
            for *_, transition_cache in self._automaton.values():
                transition_cache.clear()
        left = self._spellings[left_id]
        right = self._spellings[right_id]
        parts = list(left + right)
        while len(parts) > 1:
            merge_scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in zip(parts, parts[1:])
            ]
            best_index = merge_scores.index(max(merge_scores))
            if merge_scores[best_index] == -math.inf:
                break
            parts[best_index : best_index + 2] = [
                parts[best_index] + parts[best_index + 1]
            ]
        return parts == ([left, right] if left else [right])
