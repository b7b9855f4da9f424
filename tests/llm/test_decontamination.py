"""Test benchmark overlap detection against a brute-force sliding-window reference."""

import hashlib
import random
import re
import string
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from shiftledger.llm import decontamination, queries
from shiftledger.llm.decontamination import (
    OverlapRules,
    drop_contaminated,
    find_contamination,
)
from shiftledger.llm.tables import BENCHMARK
from tests.llm.support import (
    make_documents,
    random_words,
    uses_python_worker,
    read_texts,
    ngrams,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, collect_rows


def _split_words(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def _assert_matches_reference(spark, folder):
    item_ids_by_window = defaultdict(set)
    for item in pq.read_table(f"{folder}/benchmark.parquet").to_pylist():
        if words := _split_words(item["text"]):
            for window in ngrams(words, min(len(words), 10)):
                item_ids_by_window[window].add(str(item["item_id"]))
    expected = []
    for doc_id, text in sorted(read_texts(folder).items()):
        words = _split_words(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_window)):
            for start, window in enumerate(ngrams(words, size)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_window[window]
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert collect_rows(queries.benchmark_overlaps(spark, folder)) == expected


def test_overlaps_match_sliding_window_reference(spark, corpus):
    _assert_matches_reference(spark, corpus)


def test_short_items_repeated_words_and_near_misses_match_reference(spark, tmp_path):
    rng = random.Random(1)
    items = [random_words(rng, length) for length in (1, 2, 3, 9, 10, 11, 40)] + [
        rng.choices("ab", k=14) for _ in range(6)
    ]
    long_item = items[6]
    texts = [
        *(
            random_words(rng, prefix_len) + item + random_words(rng, suffix_len)
            for item in items
            for prefix_len, suffix_len in ((0, 0), (5, 0), (0, 5))
        ),
        *(part for item in items for part in (item[1:], item[:-1])),
        *(rng.choices("ab", k=rng.randrange(60)) for _ in range(60)),
        long_item[:9] + ["x"] + long_item[10:19] + long_item[20:29],
        long_item[:12] + long_item[20:30] + ["x"] + long_item[5:15],
        random_words(rng, 50_000) + long_item,
        items[0] * 30,
    ]
    input_rows = [
        (n, rng.choice([" ", "_", ".\n", "\0"]).join(words).replace("a", "A"))
        for n, words in enumerate(texts)
    ]
    benchmark = [
        *((7 * n, " ".join(words)) for n, words in enumerate(items)),
        (7, " ".join(long_item[:10])),
        (1, "?"),
        (2,),
    ]
    _assert_matches_reference(
        spark, write_corpus(tmp_path, documents=input_rows, benchmark=benchmark * 2)
    )


@pytest.mark.parametrize("percent", [50, 75])
def test_prefix_filter_keeps_partially_matching_windows(spark, percent):
    rng = random.Random(2)
    items, texts = (
        [rng.choices("abc", k=size) for _ in range(count)]
        for count, size in ((3, 10), (40, 25))
    )
    expected = []
    for words in texts:
        hit_positions = set()
        for window in (window for item in items for window in ngrams(item, 9)):
            for start, doc_window in enumerate(ngrams(words, 9)):
                if (
                    100
                    * sum(
                        a == b for a, b in zip(ngrams(window, 2), ngrams(doc_window, 2))
                    )
                    >= percent * 8
                ):
                    hit_positions.update(range(start, start + 9))
        expected.append(hit_positions)
    rules = OverlapRules(
        window_words=9, shingle_words=2, percent=percent, filter_slots=1
    )
    benchmark = make_df(spark, BENCHMARK, enumerate(map(" ".join, items)))
    actual = collect_rows(
        find_contamination(
            make_documents(spark, map(" ".join, texts)), benchmark, rules
        ),
        "doc_id",
        "hits",
    )
    assert (
        any(expected)
        and [
            {n for start, end in hits for n in range(start, end)} for _, hits in actual
        ]
        == expected
    )


def test_edge_case_rows_are_checked_independently_without_python_workers(
    spark, monkeypatch
):
    original_store = decontamination.store

    def assert_native_and_store(df):
        assert not uses_python_worker(df)
        return original_store(df)

    monkeypatch.setattr(decontamination, "store", assert_native_and_store)
    input_rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (1, "clean"),
        (2, "x y"),
        (3, None),
        (None, "a b c"),
        (None, "clean"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", input_rows),
        "words",
        "serial",
        "dropped",
        "text_hash",
    )
    benchmark = with_conflicting_columns(
        make_df(spark, BENCHMARK, [(5, "A, b c!"), (None, "x y")]), "words", "window"
    )
    assert collect_rows(
        find_contamination(docs, benchmark), "doc_id", "n_words", "n_hit", "item_ids"
    ) == [
        (1, 1, 0, []),
        *[(1, 4, 3, [5])] * 2,
        (2, 2, 2, []),
        (3, 0, 0, []),
        (None, 1, 0, []),
        (None, 3, 3, [5]),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and collect_rows(
        clean_docs, "doc_id", "text"
    ) == [(1, "clean"), (3, None), (None, "clean")]
