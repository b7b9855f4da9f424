"""BPE encoding that produces the same token ids as `tokenizers`, several times faster.

Each distinct pre-token in a batch is encoded once, in most cases by `tiktoken`. It merges any two parts
that form a token, lowest id first, whereas the tokenizer definition merges only its listed pairs. The two
agree if ids follow the merge order and every token encodes to itself, which is validated at load time.
Other definitions, and pre-tokens that do not qualify for the fast path, fall back to `tokenizers`.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from shiftledger.llm.pretokens import Pretokens, whitespace_end_byte_mask
from shiftledger.llm.words import (
    to_list_array,
    counts_to_offsets,
    sum_by_group,
    get_text_buffers,
)

# The byte-level pre-tokenization regex, and the bytes that map to themselves in byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_WHITESPACE_CHARS = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
# Lowest UTF-8 lead byte for U+0800 and above, which the libraries' Unicode versions may classify differently.
_MIN_THREE_BYTE_LEAD = 0xE0


class BytePairEncoder:
    """Encodes texts as `Tokenizer.encode(text, add_special_tokens=False)` does, without truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._added = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        self._ranked = None
        if _merges_by_rank(self._library):
            ranks = _build_token_ranks(self._library)
            self._ranked = tiktoken.Encoding(
                "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            self._widths = np.zeros(max(ranks.values()) + 1, np.int64)
            self._widths[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null."""
        if self._ranked is None:
            return self._encode_by_library(texts.fill_null(""))
        pretokens = Pretokens.of(texts, _WHITESPACE_CHARS)
        fast_path_mask = self._are_plain(pretokens.distinct)
        fast_path_ids = self._encode_by_rank(pretokens.distinct.filter(fast_path_mask))
        fallback_ids = self._encode_by_library(
            pretokens.distinct.filter(~fast_path_mask)
        )
        indices = (
            np.where(
                fast_path_mask,
                np.cumsum(fast_path_mask),
                len(fast_path_ids) + np.cumsum(~fast_path_mask),
            )
            - 1
        )
        return pretokens.spell_out(
            pa.concat_arrays([fast_path_ids, fallback_ids]).take(indices)
        )

    def _are_plain(self, pretokens: pa.Array) -> np.ndarray:
        """Return a mask of the pre-tokens that qualify for the fast path.

        They keep their boundaries when concatenated in any order, and contain no added tokens
        or characters at or above U+0800.
        """
        data, offsets = get_text_buffers(pretokens)
        mask = (data[offsets[:-1]] == ord(" ")) & ~whitespace_end_byte_mask(
            data[offsets[1:] - 1], _WHITESPACE_CHARS
        )
        mask &= sum_by_group(data >= _MIN_THREE_BYTE_LEAD, offsets) == 0
        for token in self._added:
            mask &= ~pc.match_substring(pretokens, token).to_numpy(zero_copy_only=False)
        return mask

    def _encode_by_rank(self, pretokens: pa.Array) -> pa.ListArray:
        data, offsets = get_text_buffers(pretokens)
        ids = self._ranked.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        return to_list_array(
            ids, np.searchsorted(counts_to_offsets(self._widths[ids]), offsets)
        )

    def _encode_by_library(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self._library.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> BytePairEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process."""
    return BytePairEncoder(definition)


def _merges_by_rank(tokenizer: Tokenizer) -> bool:
    """Check whether this is a standard byte-level BPE tokenizer whose merges are determined by token ids alone."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or model["type"] != "BPE"
    ):
        return False
    if (
        pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or model["dropout"]
    ):
        return False
    if any(
        " " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"]
        for t in config["added_tokens"]
    ):
        return False
    merged_ids = [
        model["vocab"].get(left + right, -1) for left, right in model["merges"]
    ]
    vocabulary = _ordinary_tokens(tokenizer)
    return (
        merged_ids == sorted(set(merged_ids))
        and len(vocabulary) == 256 + len(merged_ids)
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in vocabulary)
    )


def _ordinary_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    added_tokens = tokenizer.get_added_tokens_decoder()
    return {
        token: token_id
        for token, token_id in tokenizer.get_vocab().items()
        if token_id not in added_tokens
    }


def _build_token_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map each token's bytes to its rank. The vocabulary stores non-printable bytes as characters from U+0100 up."""
    non_printable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    byte_decoder = {
        0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
    }
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in _ordinary_tokens(tokenizer).items()
    }
