"""Test token IDs against the tokenizers library, and sequence packing against a sequential reference."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shiftledger.llm import queries
from shiftledger.llm.byte_pairs import BytePairEncoder
from shiftledger.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from shiftledger.llm.packing_plan import plan_packing
from shiftledger.llm.tables import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_texts,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))


def _get_sequence_lengths(placements, capacity):
    """Return sorted sequence lengths for `(sequence_id, offset, length)` rows, asserting no gaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def _reference_sequence_lengths(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if candidate_lengths := [
            length for length in large_lengths if loads[-1] + length <= capacity
        ]:
            loads[-1] += candidate_lengths[-1]
            large_lengths.remove(candidate_lengths[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def test_chunking_and_packing_match_sequential_reference(spark, corpus, library):
    expected = []
    for doc_id, text in sorted(read_texts(corpus).items()):
        token_ids = np.array(
            [*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    packed = collect_rows(queries.packed_pieces(spark, corpus))
    assert [row[:5] for row in packed] == expected
    assert _get_sequence_lengths(
        [(*row[5:], row[3]) for row in packed], 1024
    ) == _reference_sequence_lengths([p[3] for p in packed], 1024)


@pytest.mark.parametrize("seed", range(40))
def test_plan_from_length_histogram_matches_sequential_reference(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 9, 12, 30, 100])
    lengths = rng.choices(
        [rng.randint(1, capacity) for _ in range(rng.randint(1, 20))],
        k=rng.randrange(300),
    )
    placements = [
        (
            p.first_sequence + n // p.per_sequence,
            p.first_offset + n % p.per_sequence * p.length,
            p.length,
        )
        for p in plan_packing(Counter(lengths), capacity)
        for n in range(p.end_rank - p.first_rank)
    ]
    assert _get_sequence_lengths(placements, capacity) == _reference_sequence_lengths(
        lengths, capacity
    )


def test_plan_size_is_bounded_regardless_of_piece_count():
    rng = random.Random(1)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(1, 10**10) for length in range(1, 1025)}, 1024
            )
        )
        < 10 * 1024
    )


def test_document_tokens_round_trip_through_packed_sequences(spark, library):
    texts = [*EDGE_CASE_TEXTS, "many more words " * 20_000]
    docs = with_conflicting_columns(make_documents(spark, texts), "ids", "length")
    pieces = tokenize_and_chunk(
        docs, get_tokenizer_path(queries.PACKING_TOKENIZER), 64, 2
    )
    packed = pack_pieces(pieces, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    restored = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in collect_rows(
        packed, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    assert list(restored.values()) == [
        [*library.encode(t or "", add_special_tokens=False).ids, 2] for t in texts
    ]


def test_packing_of_edge_case_pieces_is_independent_of_partitioning(spark):
    input_rows = [(n % 90 or None, 0, n % 90 % 7 + 1) for n in range(200)] + [
        (1, 1, 0),
        (2, 1, None),
    ]
    pieces = with_conflicting_columns(
        make_df(spark, "doc_id bigint, piece int, length bigint", input_rows),
        "row",
        "rank",
        "offset",
    )
    first, second = (
        collect_rows(pack_pieces(df, 10), "sequence_id", "offset", "length", "doc_id")
        for df in (pieces, pieces.repartition(5))
    )
    assert (
        first == second
        and len(first) == 200
        and _get_sequence_lengths([row[:3] for row in first], 10)
    )
    with pytest.raises(ValueError, match="from 1 to 5"):
        pack_pieces(pieces, 5)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_byte_pair_encoder_matches_tokenizers_library(name):
    rng = random.Random(2)
    parts = [*"ab 1'.\n\t\xa0é日", " ", " ", "'s", "the", "<|endoftext|>", "\u2003"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=20)) for _ in range(1500)),
    ]
    texts += [f"x a{c}b 1{c}2 .{c}. {c}{c} {c}  {c}'s" for c in map(chr, range(0x900))]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoder = BytePairEncoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert encoder.encode(pa.array([None, ""])).to_pylist() == [[], []]
