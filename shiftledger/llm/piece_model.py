"""SentencePiece model wrapper shared by encoding, decoding and token counting."""

from __future__ import annotations

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shiftledger.llm.pretokens import Pretokens

SPACE_MARK = "▁"


class PieceModel:
    """Vocabulary and normalizer of a serialized model. Pieces use plain spaces instead of `SPACE_MARK`.

    Attributes:
        library: The underlying `SentencePieceProcessor`.
        ids: Maps each piece that can match text to its id. Excludes control, byte, unknown and unused pieces.

    Raises:
        ValueError: If a piece crosses a word boundary, so words cannot be encoded independently.
    """

    def __init__(self, content: bytes) -> None:
        self.library = processor = SentencePieceProcessor(model_proto=content)
        reserved_checks = (
            processor.is_control,
            processor.is_byte,
            processor.is_unknown,
            processor.is_unused,
        )
        self.ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        }
        if any(" " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError("the model has pieces that span words")

    @property
    def is_unigram(self) -> bool:
        """Whether this is a unigram model with log-probability scores. Only those support n-best encoding."""
        try:
            self.library.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return False
        return True

    def pretokens(self, texts: pa.Array) -> Pretokens:
        """Normalize the texts and split them into pre-tokens. Normalization may add a leading space."""
        normalized = [
            self.library.normalize(text or "").replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        return Pretokens.of(pa.array(normalized, pa.large_string()))
