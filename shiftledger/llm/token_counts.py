"""Exact SentencePiece token counts that skip the merge step for most words.

No piece spans two pre-tokens, so a text's token count is the sum over its pre-tokens. Before the job
starts, each vocabulary string is encoded on its own to find those that yield a single token. Pre-tokens
in that set count as one token. Only the rest are encoded, each once per slice of texts.
"""

from __future__ import annotations

from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shiftledger.llm.piece_model import PieceModel
from shiftledger.llm.pretokens import SLICE_BYTES
from shiftledger.llm.tasks import sliced_udf
from shiftledger.llm.words import sum_by_group

# Serialized protobuf for `normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}`.
# Appending it to a serialized model overrides those two settings.
_KEEP_SPACES_PROTO = b"\x1a\x04\x18\x00\x20\x00"


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens`, the number of SentencePiece tokens in each `text`, excluding BOS and EOS.

    Null or empty texts have zero tokens. Rows are counted independently, regardless of id, with no shuffle.
    Long texts are not truncated, an existing `n_tokens` is overwritten, and empty input gives empty output.
    """
    content = Path(model_path).read_bytes()
    count_fn = partial(
        _count_tokens,
        content,
        pa.array(find_self_encoding_tokens(content), pa.large_string()),
    )
    return docs.withColumn(
        "n_tokens",
        sliced_udf(docs.sparkSession, count_fn, "bigint", SLICE_BYTES)("text"),
    )


def find_self_encoding_tokens(content: bytes) -> list[str]:
    """Return the vocabulary strings that encode to their own token id. Merges may not reach every entry."""
    model, processor = _load(content)
    encodings = processor.encode(list(model.ids), num_threads=1)
    return [
        piece
        for (piece, piece_id), ids in zip(model.ids.items(), encodings, strict=True)
        if ids == [piece_id]
    ]


def _count_tokens(content: bytes, proven: pa.Array, texts: pa.Array) -> pa.Array:
    model, processor = _load(content)
    pretokens = model.pretokens(texts)
    unmatched_indices = np.flatnonzero(
        ~pc.is_in(pretokens.distinct, proven).to_numpy(zero_copy_only=False)
    )
    words = (
        pretokens.distinct.take(unmatched_indices)
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    counts = np.ones(len(pretokens.distinct), np.int64)
    counts[unmatched_indices] = list(map(len, processor.encode(words, num_threads=1)))
    return pa.array(sum_by_group(counts[pretokens.codes], pretokens.bounds))


@lru_cache(maxsize=1)
def _load(content: bytes) -> tuple[PieceModel, SentencePieceProcessor]:
    """Load the model, along with a processor that leaves whitespace in pre-tokens unchanged."""
    return PieceModel(content), SentencePieceProcessor(
        model_proto=content + _KEEP_SPACES_PROTO
    )
