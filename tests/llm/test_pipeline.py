"""Tests that each pipeline stage processes the previous stage's output. The email address is synthetic."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shiftledger.llm import queries
from shiftledger.llm.frames import store
from shiftledger.llm.tables import DOCUMENTS, get_tokenizer_path
from shiftledger.queries.context import read
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_words,
    uses_python_worker,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, collect_rows


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    clean = [" ".join(random_words(rng, 120)) for _ in range(60)]
    low_quality = [
        " ".join(word + "$$$" for word in random_words(rng, 120)) for _ in range(10)
    ]
    unique_text = " ".join(random_words(rng, 100))
    injected_texts = {
        100: " ".join(replace_random_words(rng, clean[0].split(), 2)),
        101: f"{unique_text} {clean[1]}",
        102: f"{clean[2]} {clean[3]}",
        103: f"{unique_text[::-1]} a@example.org",
    }
    texts = dict(enumerate([*clean, *low_quality, *EDGE_CASE_TEXTS])) | injected_texts
    input_rows = [
        (n, text, None, "web", text and len(text) or 0) for n, text in texts.items()
    ]
    labels = [(n, int(n < 60)) for n in range(66)] + [(103, 1)]
    corpus_dir = write_corpus(
        tmp_path, documents=input_rows + input_rows[:2], labels=labels
    )

    docs, ids_by_stage = read(spark, corpus_dir, DOCUMENTS), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(
            spark,
            with_conflicting_columns(docs, "kept", "spans", "removed_words"),
            corpus_dir,
        )
        assert result.dtypes == docs.dtypes and not (
            name == "pii" and uses_python_worker(result)
        )
        docs = store(result)
        ids_by_stage.append([doc_id for (doc_id,) in collect_rows(docs, "doc_id")])
    assert ids_by_stage == [
        sorted([0, 1, *range(60), *injected_texts]),
        [*range(60), 101, 102, 103],
        *[[*range(60), 101, 103]] * 2,
    ]

    expected = [
        *enumerate(clean),
        (101, f"{unique_text} "),
        (103, f"{unique_text[::-1]} [EMAIL]"),
    ]
    assert collect_rows(docs) == [
        (n, text, None, "web", len(text)) for n, text in expected
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    packed = collect_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir), "doc_id", "ids"
    )
    assert [
        (n, tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()))
        for n, ids in packed
    ] == expected


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [("quality_rules", 3), ("near_dedup", 5), ("substring_dedup", 6), ("pii", 6)],
)
def test_each_stage_handles_nulls_and_duplicate_rows(
    spark, empty_corpus, name, rows_left
):
    text = " ".join(random_words(random.Random(2), 30_000))
    input_df = make_df(
        spark,
        DOCUMENTS,
        [(1, text), (1, text), (None, text), (2, None), (3, ""), (None, None)],
    )
    output_rows = collect_rows(
        dict(corpus_pipeline.STAGES)[name](spark, input_df, empty_corpus)
    )
    assert len(output_rows) == rows_left and set(output_rows) <= set(
        collect_rows(input_df)
    )


def test_packing_handles_long_duplicate_texts_and_conflicting_columns(
    spark, empty_corpus
):
    text = " ".join(random_words(random.Random(2), 30_000))
    input_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS, [(1, text), (1, text), (None, text)]),
        "ids",
        "piece",
        "offset",
    )
    packed = collect_rows(
        corpus_pipeline.pack_sequences(spark, input_df, empty_corpus),
        "doc_id",
        "piece",
        "ids",
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    expected = np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, queries.END_ID], "<u4"
    ).tobytes()
    duplicate_pieces, null_id_pieces = (
        [ids for doc_id, _, ids in packed if doc_id == target_id]
        for target_id in (1, None)
    )
    assert [
        b"".join(pieces)
        for pieces in (duplicate_pieces[::2], duplicate_pieces[1::2], null_id_pieces)
    ] == [expected] * 3


def test_packing_emits_eos_token_for_rows_without_text_or_id(spark, empty_corpus):
    packed = corpus_pipeline.pack_sequences(
        spark, make_df(spark, DOCUMENTS, [(None,), (None,), (1, "")]), empty_corpus
    )
    assert collect_rows(packed, "sequence_id", "offset", "ids") == [
        (0, offset, b"\x02\0\0\0") for offset in range(3)
    ]


def test_fully_filtered_corpus_produces_no_sequences(spark, odd_corpus):
    assert corpus_pipeline.run(spark, odd_corpus).isEmpty()
