"""Vectorized word tokenization and 64-bit hashing for a slice of texts, using NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """Concatenated texts and the byte offsets of their words.

    Attributes:
        data: The UTF-8 bytes of all texts.
        offsets: Text `i` is `data[offsets[i]:offsets[i + 1]]`.
        starts, ends: The byte range of each word.
        bounds: Text `i` contains the words from `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split the texts on whitespace. Null texts have no words."""
        data, offsets = get_text_buffers(texts)
        is_word_byte = np.concatenate(
            [[False], (data != ord(" ")) & ~between(data, "\t", "\r"), [False]]
        )
        prev_is_word = is_word_byte[:-1]
        next_is_word = is_word_byte[1:]
        is_boundary = prev_is_word != next_is_word
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & next_is_word)
        return cls(
            data,
            offsets,
            starts,
            np.flatnonzero(is_boundary & prev_is_word),
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """Hash each word, lowercasing ASCII letters first if `fold_case` is set."""
        data = (
            self.data | (between(self.data, "A", "Z").view(np.uint8) << 5)
            if fold_case
            else self.data
        )
        return hash_spans(data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their Arrow-style offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_binary_array(
    binary_array: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column built by `to_binary_array` back into its values and offsets."""
    data, offsets = get_text_buffers(binary_array)
    return data.view(dtype), offsets // dtype.itemsize


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return (data >= ord(first)) & (data <= ord(last))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def in_any_range(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the values that fall in any half-open range `[start, end)`."""
    return np.searchsorted(np.sort(starts), values, "right") > np.searchsorted(
        np.sort(ends), values, "right"
    )


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each item, for groups delimited by `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each group delimited by `offsets`. For booleans, count the true values."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    return np.diff(counts_to_offsets(values)[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte range, reading eight bytes at a time."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    excess_bytes = np.maximum(
        chunk_offsets + 8 - np.repeat(lengths, chunk_counts), 0
    ).view(np.uint64)
    values = uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets] << (
        8 * excess_bytes
    )
    sums = np.add.reduceat(
        mix64(values + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        counts_to_offsets(chunk_counts)[:-1],
    )
    return mix64(sums + lengths.view(np.uint64))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` consecutive values."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per group delimited by `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each group delimited by `offsets`."""
    buffers = [
        None,
        pa.py_buffer(values.itemsize * offsets),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
