"""Thresholds that define a repeated passage, and the search parameters derived from them."""

from __future__ import annotations

import math
from dataclasses import dataclass

MAX_MIN_WORDS = 2000


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for matching a passage to an earlier text by word-level edit distance, ignoring ASCII case.

    Attributes:
        min_words: The minimum length, in words, of a passage to remove.
        min_identity: One minus the maximum ratio of edits to the two texts' mean length in words. Must be below 1.
    """

    min_words: int = 50
    min_identity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.min_identity < 1:
            raise ValueError("min_identity must lie between 0 and 1")
        if not 0 < self.min_words <= MAX_MIN_WORDS:
            raise ValueError(f"min_words must lie between 1 and {MAX_MIN_WORDS}")

    @property
    def edits(self) -> float:
        """The maximum number of edits in a minimum-length passage."""
        return round((1 - self.min_identity) * self.min_words, 9)

    @property
    def sure_run(self) -> int:
        """The seed length: the number of consecutive unchanged words that every passage is guaranteed to contain.

        This follows from the pigeonhole principle, as k edits split the unchanged words into at most k + 1 runs.
        """
        return math.ceil(round((self.min_words - self.edits) / (self.edits + 1), 9))

    @property
    def window_seeds(self) -> int:
        """The number of seeds in an unedited minimum-length passage."""
        return self.min_words - self.sure_run + 1

    @property
    def evidence(self) -> int:
        """The number of words a chain's seeds must cover: twice the seed length, unless the edits can leave fewer."""
        return min(
            2 * self.sure_run, self.min_words - self.sure_run * math.floor(self.edits)
        )

    @property
    def reach(self) -> int:
        """The maximum gap in words between two runs of a chain, and how far an alignment extends beyond its chain."""
        return self.min_words + math.ceil(self.edits) + self.sure_run

    @property
    def shortest_source(self) -> int:
        """The minimum length in words of a passage's source, reached when all edits are insertions."""
        return math.floor(
            self.min_words * (1 + self.min_identity) / (3 - self.min_identity)
        )
