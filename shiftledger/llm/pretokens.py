"""Pre-tokenization: split texts at spaces that no token spans, so each distinct pre-token is tokenized only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shiftledger.llm.words import to_list_array, get_text_buffers

# Larger slices deduplicate better, because a smaller fraction of their pre-tokens is distinct.
SLICE_BYTES = 6 << 20


@dataclass(frozen=True)
class Pretokens:
    """Texts as dictionary-encoded sequences of pre-tokens (words with their leading spaces).

    Attributes:
        distinct: The distinct pre-tokens.
        codes: The index into `distinct` of every pre-token, concatenated across texts.
        bounds: Offsets into `codes`. Text `i` corresponds to `codes[bounds[i]:bounds[i + 1]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, whitespace: str = " ") -> Pretokens:
        """Split before every space, unless the preceding byte could be the last byte of a `whitespace` character."""
        data, offsets = get_text_buffers(texts)
        space_offsets = np.flatnonzero(data == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            space_offsets[
                ~whitespace_end_byte_mask(data[space_offsets - 1], whitespace)
            ]
        ] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pretokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = pretokens.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def spell_out(self, ids: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given the token ids of each distinct pre-token."""
        expanded_ids = ids.take(self.codes)
        return to_list_array(
            expanded_ids.values, expanded_ids.offsets.to_numpy()[self.bounds]
        )


def whitespace_end_byte_mask(data: np.ndarray, whitespace: str) -> np.ndarray:
    """Return a mask of the bytes that equal the last UTF-8 byte of any `whitespace` character."""
    return np.isin(data, [char.encode()[-1] for char in whitespace], kind="table")
