"""Run-length encoded seed matches, stored as NumPy arrays.

A seed is a short word n-gram. A run records that `length` consecutive seeds starting at position `place`
match those starting at the earlier position `source`, so it represents that many matches on one diagonal.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shiftledger.llm.sections import POSITION_BITS
from shiftledger.llm.words import (
    to_list_array,
    to_struct_array,
    offsets_to_group_ids,
    concat_ranges,
    find_run_offsets,
)

RUNS_TYPE = "array<struct<place: bigint, source: bigint, length: bigint>>"


class Runs(NamedTuple):
    """Runs of seed matches, sorted by start position (`place`)."""

    place: np.ndarray
    source: np.ndarray
    length: np.ndarray

    @classmethod
    def of_matches(cls, positions: np.ndarray, sources: np.ndarray) -> Runs:
        """Merge individual matches into runs. The input must be sorted by position."""
        offsets = find_run_offsets(
            positions - np.arange(len(positions)), positions - sources
        )
        return cls(positions[offsets[:-1]], sources[offsets[:-1]], np.diff(offsets))

    @classmethod
    def of_lists(cls, run_lists: pa.Array) -> Runs:
        """Build runs from a `RUNS_TYPE` column."""
        runs = cls(*(field.to_numpy() for field in run_lists.flatten().flatten()))
        return runs.take(np.argsort(runs.place, kind="stable"))

    def by_section(self) -> list[pa.Array]:
        """Group the runs by section, returning the section ids and a `RUNS_TYPE` column of their runs."""
        section_ids = self.place >> POSITION_BITS
        offsets = find_run_offsets(section_ids)
        return [
            pa.array(section_ids[offsets[:-1]]),
            to_list_array(to_struct_array(**self._asdict()), offsets),
        ]

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand the runs into the position and source position of every seed."""
        return concat_ranges(self.place, self.length), concat_ranges(
            self.source, self.length
        )

    def take(self, indexer: np.ndarray | slice) -> Runs:
        """Select runs by index array, boolean mask or slice."""
        return Runs(*(field[indexer] for field in self))

    def united(self) -> Runs:
        """Merge overlapping or adjacent runs on the same diagonal."""
        runs = self.take(np.argsort(self.place - self.source, kind="stable"))
        diagonal_ids = offsets_to_group_ids(
            find_run_offsets(runs.place - runs.source, runs.place >> POSITION_BITS)
        )
        starts = (diagonal_ids << POSITION_BITS) | (runs.place % (1 << POSITION_BITS))
        max_ends = np.maximum.accumulate(starts + runs.length)
        offsets = find_run_offsets(np.cumsum(starts > np.roll(max_ends, 1)))
        first = offsets[:-1]
        merged = Runs(
            runs.place[first],
            runs.source[first],
            max_ends[offsets[1:] - 1] - starts[first],
        )
        return merged.take(np.argsort(merged.place, kind="stable"))

    def thinned(self, min_length: int) -> Runs:
        """Prune redundant runs of at least `min_length` seeds.

        Among those that start in the same `min_length`-wide bucket, keep the first to start and the
        last to end, which together cover the rest.
        """
        long_indices = np.flatnonzero(self.length >= min_length)
        buckets = self.place[long_indices] // min_length
        offsets = find_run_offsets(buckets)
        by_end = long_indices[
            np.lexsort((self.place[long_indices] + self.length[long_indices], buckets))
        ]
        keep_mask = self.length < min_length
        keep_mask[long_indices[offsets[:-1]]] = keep_mask[by_end[offsets[1:] - 1]] = (
            True
        )
        return self.take(keep_mask)

    def without_echoes(self, max_distance: int) -> Runs:
        """Drop runs that start within `max_distance` of an earlier run with the same source, as in repetitive text."""
        order = np.argsort(self.source, kind="stable")
        keep_mask = np.ones(len(order), bool)
        keep_mask[order[1:]] = (np.diff(self.source[order]) != 0) | (
            np.diff(self.place[order]) > max_distance
        )
        return self.take(keep_mask)

    def clusters(
        self, seed_words: int, max_gap: int, min_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Cluster runs that share a source section other than their own and are at most `max_gap` words apart.

        Returns the run indices, grouped by cluster, and the cluster sizes. Clusters covering fewer than
        `min_words` words are dropped, which removes nearly all of the many chance matches in a large corpus.
        """
        source_sections = self.source >> POSITION_BITS
        order = np.flatnonzero(source_sections != self.place >> POSITION_BITS)
        order = order[np.argsort(source_sections[order], kind="stable")]
        starts = self.place[order]
        n_words = self.length[order] + seed_words - 1
        gaps = starts - np.roll(starts + n_words, 1)
        offsets = find_run_offsets(source_sections[order], np.cumsum(gaps > max_gap))
        gaps[offsets[:-1]] = 0
        keep_mask = (
            np.add.reduceat(np.maximum(n_words + np.minimum(gaps, 0), 0), offsets[:-1])
            >= min_words
        )
        return (
            order[np.repeat(keep_mask, np.diff(offsets))],
            np.diff(offsets)[keep_mask],
        )
