"""Compute shingle sets and their SuperMinHash signatures (Ertl, 2017) for a batch of texts.

Each element ranks the signature slots by its own random permutation, and its value for a slot is that
rank plus a random fraction. Each slot keeps the minimum value. As with MinHash, two sets match in a slot
with probability equal to their Jaccard similarity, but an element that is the minimum in one slot is less
likely to be the minimum in another, which reduces the variance. Once every slot is filled, higher ranks
cannot change the signature and are never generated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shiftledger.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    counts_to_offsets,
    sum_by_group,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
    hash_windows,
)

_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_MASK = np.uint64(0xFFFF_FFFF)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and the per-text offsets into them.

    A-Z are lowercased. A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    words = TokenizedTexts.of(texts)
    # Zero-pad short texts to one full shingle.
    lengths = np.where(words.counts > 0, np.maximum(words.counts, shingle_size), 0)
    text_starts = counts_to_offsets(lengths)[:-1]
    padded = np.zeros(lengths.sum(), np.uint64)
    padded[concat_ranges(text_starts, words.counts)] = words.hashes(fold_case=True)
    counts = np.maximum(lengths - shingle_size + 1, 0)
    shingles = hash_windows(padded, shingle_size)[concat_ranges(text_starts, counts)]
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], counts_to_offsets(sum_by_group(is_first, offsets))


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int, seed: int = 0
) -> np.ndarray:
    """Return one signature of `size` slots per set. A slot holds the rank in its high 32 bits and the fraction in its low."""
    signatures = np.full((len(offsets) - 1, size), _EMPTY_SLOT)
    set_ids = offsets_to_group_ids(offsets)
    rng_states = mix64(elements + np.uint64(seed))
    is_active = np.diff(offsets) > 0
    permutations = _SlotPermutations(size)
    for rank in range(size):
        rng_states = rng_states + GOLDEN_RATIO_64
        random_bits = mix64(rng_states)
        slots = permutations.deal(
            rank,
            rank
            + (((random_bits >> 32) * np.uint64(size - rank)) >> 32).view(np.int64),
        )
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * size + slots,
            (random_bits & _FRACTION_MASK) | np.uint64(rank << 32),
        )

        has_empty_slots = signatures[is_active].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slots.any():
            break
        if not has_empty_slots.all():
            is_active[np.flatnonzero(is_active)] = has_empty_slots
            element_mask = is_active[set_ids]
            set_ids = set_ids[element_mask]
            rng_states = rng_states[element_mask]
            permutations.keep(element_mask)
    return signatures


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of `band_size` slots to a signed key, salted by band index so that bands do not share keys."""
    num_bands = signatures.shape[1] // band_size
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for slot in range(band_size):
        keys = mix64(keys + signatures[:, slot : num_bands * band_size : band_size])
    return keys.view(np.int64)


def max_band_size(size: int, similarity: float, false_negative_rate: float) -> int:
    """Return the largest band size at which two sets of this similarity share no band with at most the given probability."""
    valid_sizes = (
        band_size
        for band_size in range(1, size + 1)
        if (1 - similarity**band_size) ** (size // band_size) <= false_negative_rate
    )
    return max(valid_sizes, default=1)


class _SlotPermutations:
    """Incremental Fisher-Yates shuffles of the slots, one per element, advanced in lockstep.

    The permutation arrays are allocated lazily at the second step, which elements of large sets never reach.
    """

    def __init__(self, size: int) -> None:
        self._fresh = np.arange(size, dtype=np.min_scalar_type(size - 1))
        self._first_draws = self._decks = self._starts = None

    def deal(self, rank: int, swap_indices: np.ndarray) -> np.ndarray:
        """Return each element's slot for `rank`, given its random swap index, which must be at least `rank`."""
        if rank == 0:
            self._first_draws = swap_indices
            return swap_indices
        if rank == 1:
            self._decks, self._starts = np.tile(
                self._fresh, len(swap_indices)
            ), np.arange(len(swap_indices)) * len(self._fresh)
            self._decks[self._starts + self._first_draws] = 0
        positions = self._starts + swap_indices
        slots = self._decks[positions]
        self._decks[positions] = self._decks[self._starts + rank]
        return slots

    def keep(self, mask: np.ndarray) -> None:
        """Keep only the elements selected by `mask`."""
        if self._decks is None:
            self._first_draws = self._first_draws[mask]
        else:
            self._starts = self._starts[mask]
