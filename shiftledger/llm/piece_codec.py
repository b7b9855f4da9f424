"""SentencePiece encoding and decoding. Both work row by row, without a shuffle.

The model file is read on the driver and serialized with the tasks. Executors build its automaton
once and keep a bounded cache of token ids per word.
"""

from __future__ import annotations

import codecs
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftledger.llm.frames import with_struct_fields
from shiftledger.llm.piece_model import SPACE_MARK, PieceModel
from shiftledger.llm.pretokens import SLICE_BYTES
from shiftledger.llm.tasks import sliced_udf, iter_slices
from shiftledger.llm.viterbi import Segmenter
from shiftledger.llm.words import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    get_text_buffers,
)

MAX_CACHED_WORDS = 1 << 18
MAX_CACHED_WORD_LENGTH = 24

_DECODE_ERROR_HANDLER = "replace_each_byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


def encode_pieces(
    docs: DataFrame, model_path: str, output_col: str = "ids"
) -> DataFrame:
    """Add the piece ids of each `text`, matching the SentencePiece library's output without BOS and EOS tokens.

    Null or empty texts have no ids. Strings such as `<s>` are treated as ordinary text. Rows are encoded
    independently of their ids, in time linear in the text length. An existing output column is replaced,
    and empty input returns an empty DataFrame.
    """
    content = Path(model_path).read_bytes()

    def encode(texts: pa.Array) -> pa.Array:
        return _get_encoder(content).encode(texts)

    return docs.withColumn(
        output_col,
        sliced_udf(docs.sparkSession, encode, "array<int>", SLICE_BYTES)("text"),
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Add the decoded text of each id array, which is the normalized form of the original text.

    A null array decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary
    ids decode as the unknown piece, and each invalid UTF-8 byte as U+FFFD.
    """
    content = Path(model_path).read_bytes()

    def decode(id_lists: pa.Array) -> list[str]:
        return _get_decoder(content).decode(id_lists)

    return df.withColumn(
        output_col, sliced_udf(df.sparkSession, decode, "string")(ids_col)
    )


def round_trip_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add each text's `ids`, and the text `decoded` from them.

    Equivalent to `encode_pieces` followed by `decode_pieces`, but uses one Python worker instead of two.
    """
    content = Path(model_path).read_bytes()

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(content).encode(texts)
        decoded = [
            text
            for ids_slice in iter_slices(ids)
            for text in _get_decoder(content).decode(ids_slice)
        ]
        return to_struct_array(ids=ids, decoded=pa.array(decoded, pa.string()))

    round_trip_udf = sliced_udf(
        docs.sparkSession, round_trip, "ids array<int>, decoded string", SLICE_BYTES
    )
    return with_struct_fields(docs, round_trip_udf("text"))


class _Encoder:
    def __init__(self, content: bytes) -> None:
        self._model = model = PieceModel(content)
        processor = model.library
        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in model.ids.items()
        }
        self._segmenter = Segmenter(
            model.ids,
            scores,
            byte_pair=not model.is_unigram,
            byte_ids=[
                piece_id
                for piece_id in range(len(processor))
                if processor.is_byte(piece_id)
            ],
            unknown_id=processor.unk_id(),
        )
        self._recall = lru_cache(MAX_CACHED_WORDS)(self._packed_ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        pretokens = self._model.pretokens(texts)
        packed = [
            (
                self._recall(word)
                if len(word) <= MAX_CACHED_WORD_LENGTH
                else self._packed_ids(word)
            )
            for word in pretokens.distinct.to_numpy(zero_copy_only=False)
        ]
        counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return pretokens.spell_out(
            to_list_array(
                np.frombuffer(b"".join(packed), np.int32), counts_to_offsets(counts)
            )
        )

    def _packed_ids(self, word: str) -> bytes:
        return array("i", self._segmenter.split(word)).tobytes()


class _Decoder:
    def __init__(self, content: bytes) -> None:
        model = PieceModel(content)
        processor = model.library
        piece_bytes = [b""] * len(processor)
        for piece, piece_id in model.ids.items():
            piece_bytes[piece_id] = piece.encode()
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARK)
        self._has_added_space = np.array(
            [adds_dummy_prefix and value.startswith(b" ") for value in piece_bytes]
        )
        for byte, piece_id in enumerate(
            filter(processor.is_byte, range(len(processor)))
        ):
            piece_bytes[piece_id] = bytes([byte])
        self._unknown_id = processor.unk_id()
        piece_bytes[self._unknown_id] = processor.decode([self._unknown_id]).encode()
        self._spellings = pa.array(piece_bytes, pa.large_binary())

    def decode(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        data, offsets = get_text_buffers(self._spellings.take(ids))
        text_offsets = offsets[
            counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = []
        for start, end in zip(text_offsets, text_offsets[1:]):
            if start < end:
                start += self._has_added_space[
                    ids[np.searchsorted(offsets, start, "right") - 1]
                ]
            texts.append(data[start:end].tobytes().decode(errors=_DECODE_ERROR_HANDLER))
        return texts


@lru_cache(maxsize=1)
def _get_encoder(content: bytes) -> _Encoder:
    return _Encoder(content)


@lru_cache(maxsize=1)
def _get_decoder(content: bytes) -> _Decoder:
    return _Decoder(content)
