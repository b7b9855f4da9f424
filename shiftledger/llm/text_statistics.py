"""Compute the statistics used by the quality rules for a batch of texts."""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from shiftledger.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    between,
    sum_by_group,
    hash_spans,
    hash_windows,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_nonwords",
)


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every statistic in `COUNT_COLUMNS` for each text.

    - `word_chars`: code points in words.
    - `n_symbols`, `n_capitals`, `n_punctuation`: characters in `SYMBOLS`, A-Z and ASCII punctuation, respectively.
    - `n_lines`, `n_dup_lines`: lines containing a word, and how many of those duplicate an earlier line.
    - `n_repeat_words`: words in a trigram that occurs more than once in the text, including its first occurrence.
    - `n_nonwords`: words that begin with ASCII punctuation.
    """
    words = TokenizedTexts.of(texts)
    data, offsets = words.data, words.offsets
    continuation_bytes = sum_by_group((data & 0xC0) == 0x80, offsets)
    is_punctuation = _char_mask(data, string.punctuation)
    line_offsets, is_duplicate_line = _find_repeated_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": sum_by_group(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_symbols": sum_by_group(_char_mask(data, SYMBOLS), offsets),
        "n_dup_lines": sum_by_group(is_duplicate_line, line_offsets),
        "n_repeat_words": sum_by_group(_find_repeated_words(words), words.bounds),
        "n_lines": np.diff(line_offsets),
        "n_capitals": sum_by_group(between(data, "A", "Z"), offsets),
        "n_punctuation": sum_by_group(is_punctuation, offsets),
        "n_nonwords": sum_by_group(is_punctuation[words.starts], words.bounds),
    }


def rule_ratios(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Convert the counts to length-normalized ratios, with one row per text."""
    ratio_columns = (
        ("word_chars", "n_words"),
        ("n_symbols", "n_words"),
        ("n_symbols", "n_punctuation"),
        ("n_dup_lines", "n_lines"),
        ("n_repeat_words", "n_words"),
        ("n_capitals", "word_chars"),
        ("n_punctuation", "word_chars"),
        ("n_nonwords", "n_words"),
    )
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in ratio_columns
        ]
    )


def _char_mask(data: np.ndarray, characters: str) -> np.ndarray:
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _find_repeated_lines(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets into the lines that contain a word, and a mask of the duplicates among those lines."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.offsets[1:], newlines]))
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    line_offsets = np.searchsorted(starts, words.offsets)
    return (
        line_offsets,
        _salt_hashes_by_text(
            hash_spans(words.data, starts, ends), line_offsets
        ).duplicated(),
    )


def _find_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_hashes = hash_windows(words.hashes(), REPEAT_WINDOW)[starts]
    duplicate_starts = starts[
        _salt_hashes_by_text(
            ngram_hashes, np.searchsorted(starts, words.bounds)
        ).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[duplicate_starts + shift] = True
    return is_repeated


def _salt_hashes_by_text(hashes: np.ndarray, offsets: np.ndarray) -> pd.Index:
    """Salt each hash with its text's index, so that duplicates match only within the same text."""
    return pd.Index(
        hashes
        + np.repeat(
            np.arange(len(offsets) - 1, dtype=np.uint64) * GOLDEN_RATIO_64,
            np.diff(offsets),
        )
    )
