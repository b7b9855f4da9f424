"""Tests that encoding, decoding and token counts match the SentencePiece library."""

import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from shiftledger.llm import queries, viterbi
from shiftledger.llm.piece_codec import decode_pieces, encode_pieces
from shiftledger.llm.tables import get_tokenizer_path
from shiftledger.llm.token_counts import count_tokens, find_self_encoding_tokens
from tests.llm.support import (
    make_documents,
    read_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


def _enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for piece in filter(word.startswith, pieces):
        yield from (
            [piece, *rest]
            for rest in _enumerate_segmentations(word[len(piece) :], pieces)
        )


def _reference_bpe_merge(word, scores):
    parts = list(word)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in scores
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = ["".join(parts[i : i + 2])]
    return parts


def _make_small_vocabulary(rng):
    pieces = sorted(
        {*"abc", *("".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(25))}
    )
    return pieces, {piece: token_id for token_id, piece in enumerate(pieces)}


def test_token_ids_and_decoded_text_match_sentencepiece(spark, corpus, library):
    expected = [
        (doc_id, ids, len(ids), library.decode(ids), "▁" not in (text or ""))
        for doc_id, text in sorted(read_texts(corpus).items())
        for ids in [library.encode(text or "")]
    ]
    assert collect_rows(queries.piece_round_trip(spark, corpus)) == expected


def test_token_counts_match_sentencepiece(spark, corpus, library):
    expected = [
        (doc_id, len((text or "").encode()), count, count > 4096)
        for doc_id, text in sorted(read_texts(corpus).items())
        for count in [len(library.encode(text or ""))]
    ]
    assert collect_rows(queries.token_counts(spark, corpus)) == expected


def test_encodes_random_pieces_and_very_long_texts(spark, model, library):
    rng = random.Random(1)
    parts = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(len(library))
    ] + [" ", "\n"] * 3000
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(500)]
    texts += ["".join(rng.choices("etaoin", k=200_000)), "some more words " * 500_000]
    encoded = (
        count_tokens(encode_pieces(make_documents(spark, texts), model), model)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    expected = library.encode(texts[:-1]) + [
        library.encode("some more words") * 500_000 + library.encode("a ")[1:]
    ]
    assert encoded["ids"].to_pylist() == expected and encoded[
        "n_tokens"
    ].to_pylist() == list(map(len, expected))


def test_encodes_rows_independently_and_preserves_other_columns(spark, model, library):
    input_df = make_df(
        spark, "doc_id bigint, text string", [(1, "a b"), (1, "a b"), (None, "a b")]
    )
    encoded = count_tokens(
        encode_pieces(
            with_conflicting_columns(input_df, "ids", "n_tokens", "record"), model
        ),
        model,
    )
    assert encoded.columns == ["doc_id", "text", "ids", "n_tokens", "record"]
    assert collect_rows(encoded, "doc_id", "ids", "n_tokens") == [
        (n, library.encode("a b"), 2) for n in (1, 1, None)
    ]


def test_decoding_edge_case_ids_matches_sentencepiece(spark, model, library):
    word_id = library.piece_to_id("▁the")
    first_byte_id = library.piece_to_id("<0x00>")
    invalid_utf8_ids = [first_byte_id + byte for byte in (0xE2, 0x96, 0x41, 0xFF)]
    in_vocab_cases = [
        [],
        [1, word_id, word_id, 2],
        [0, word_id],
        [first_byte_id + 0x20, word_id],
        invalid_utf8_ids,
    ]
    input_df = make_df(
        spark,
        "n int, ids array<int>",
        enumerate([*in_vocab_cases, None, [None, -5, 10**6]]),
    )
    decoded = [
        text for _, text in collect_rows(decode_pieces(input_df, model), "n", "text")
    ]
    assert decoded == [library.decode(ids) for ids in [*in_vocab_cases, [], [0, 0, 0]]]


def test_fast_path_accepts_only_single_token_strings(model, library):
    # Append a piece to the model's protobuf that no sequence of merges can produce.
    unreachable = "▁qzqzqz".encode()
    entry = bytes([0x0A, len(unreachable)]) + unreachable
    model_proto = Path(model).read_bytes() + bytes([0x0A, len(entry)]) + entry
    assert len(SentencePieceProcessor(model_proto=model_proto)) == len(library) + 1
    self_encoding = set(find_self_encoding_tokens(model_proto))
    assert {" the", "ing", "  "} <= self_encoding and not self_encoding & {
        " qzqzqz",
        "<s>",
        "<0x41>",
    }


def test_unigram_encoding_matches_sentencepiece(
    spark, data_dir, model, library, tmp_path
):
    # Synthetic model: the same pieces, with `trainer_spec {model_type: UNIGRAM}` appended. Spaces get a less
    # extreme score because SentencePiece sums in single precision, where adding -1e9 rounds away all other scores.
    model_proto = (
        Path(model)
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -1e4))
    )
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(model_proto + b"\x12\x02\x18\x01")
    words = sorted(
        {word for text in read_texts(data_dir).values() for word in split_words(text)}
    )[::10] + ["a𝔘b"]
    expected = SentencePieceProcessor(model_file=str(unigram_path)).encode(words)
    encoded = collect_rows(
        encode_pieces(make_documents(spark, words), str(unigram_path)), "doc_id", "ids"
    )
    assert [ids for _, ids in encoded] == expected != library.encode(words)


@pytest.mark.parametrize("seed", range(5))
def test_unigram_segmentation_is_optimal(seed):
    rng = random.Random(seed)
    pieces, ids = _make_small_vocabulary(rng)
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    segmenter = viterbi.Segmenter(ids, scores, False, [], -7)
    for word in ("".join(rng.choices("abc", k=length)) for length in range(14)):
        segmentation = [pieces[token_id] for token_id in segmenter.split(word)]
        best_score = max(
            sum(map(scores.get, candidate))
            for candidate in _enumerate_segmentations(word, pieces)
        )
        assert "".join(segmentation) == word and sum(
            map(scores.get, segmentation)
        ) == pytest.approx(best_score)
    assert segmenter.split("??a?") == [-7, ids["a"], -7]


@pytest.mark.parametrize("seed", range(5))
def test_bpe_segmentation_matches_reference_for_random_merge_priorities(
    seed, monkeypatch
):
    monkeypatch.setattr(viterbi, "MAX_REMEMBERED_STEPS", 50)
    rng = random.Random(seed)
    pieces, ids = _make_small_vocabulary(rng)
    scores = {piece: float(-rng.randrange(8)) for piece in pieces}
    segmenter = viterbi.Segmenter(ids, scores, True, [], -7)
    for word in ("".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(200)):
        assert [
            pieces[token_id] for token_id in segmenter.split(word)
        ] == _reference_bpe_merge(word, scores)
