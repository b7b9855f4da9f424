"""Tests that repeated passages are removed from every document but the first, and all other text is preserved."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from shiftledger.llm import passages as search
from shiftledger.llm import queries, seed_join, shadows
from shiftledger.llm.alignment import Alignment, align_chain
from shiftledger.llm.chaining import chain_anchors
from shiftledger.llm.passages import (
    PassageRules,
    find_repeated_passages,
    remove_repeated_passages,
)
from shiftledger.llm.sections import POSITION_BITS, split_into_sections
from shiftledger.scaling import joins
from tests.llm.support import (
    make_documents,
    random_words,
    read_texts,
    ngrams,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_rows


def _assert_sound_and_complete(texts, cleaned):
    """Assert that removed spans are exact, repeat earlier documents, and leave no intact 50-gram in two documents."""
    assert [row[0] for row in cleaned] == sorted(texts)
    doc_id_by_ngram, seen_words = {}, set()
    for doc_id, cleaned_text, removed_words, passages in cleaned:
        text = texts[doc_id]
        offsets = [
            0,
            *(offset for start, end, _ in passages for offset in (start, end)),
            None,
        ]
        parts = [(text or "")[start:end] for start, end in zip(offsets, offsets[1:])]
        assert cleaned_text == (text and "".join(parts[::2])) and removed_words == len(
            split_words(" ".join(parts[1::2]))
        )
        for removed_text, (*_, source_id) in zip(parts[1::2], passages, strict=True):
            words = split_words(removed_text, fold_case=True)
            assert source_id < doc_id and sum(
                word in seen_words for word in words
            ) >= max(40, 0.75 * len(words))
        for ngram in (
            ngram
            for part in parts[::2]
            for ngram in ngrams(split_words(part, fold_case=True), 50)
        ):
            assert doc_id_by_ngram.setdefault(hash(ngram), doc_id) == doc_id
        seen_words.update(split_words(text, fold_case=True))


@pytest.fixture(scope="module")
def corpus_words(data_dir):
    """Return every word occurrence in the corpus, so that samples follow its word frequencies."""
    return [
        word
        for text in read_texts(data_dir).values()
        for word in split_words(text, fold_case=True)
    ]


def test_no_long_passage_remains_in_two_documents(spark, corpus):
    _assert_sound_and_complete(
        read_texts(corpus), collect_rows(queries.texts_without_repeats(spark, corpus))
    )


def test_removes_injected_passages_exactly_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    rng = random.Random(1)
    exact, short, fuzzy, shadowed, first, second, inner, common = (
        random_words(rng, length) for length in (50, 49, 200, 52, 70, 80, 60, 60)
    )
    # Substitutions, deletions and insertions leave no run of 50 unchanged words.
    edited = [
        *fuzzy[:40],
        "x",
        *fuzzy[41:80],
        *fuzzy[82:120],
        "y",
        "z",
        *fuzzy[120:160],
        "w",
        *fuzzy[161:],
    ]
    periodic = random_words(rng, 7) * 60
    word_run = ["again"] * 900
    long = random_words(rng, 60_000)
    cases = [
        *(
            (words, 0)
            for words in (
                exact,
                short,
                fuzzy,
                first + second,
                inner + inner,
                periodic,
                word_run[:50],
                long,
                common,
            )
        ),
        ([word.upper().replace("É", "é") for word in exact], 50),
        (short, 0),
        (edited, 200),
        (second + random_words(rng, 30) + first, 150),
        (periodic, 420),
        (word_run, 900),
        (fuzzy + random_words(rng, 20) + edited, 400),
        (long, 60_000),
        # Every seed of this passage first occurs in a fragment that is too short to be removed.
        *((words, 0) for words in (shadowed[:45], shadowed[7:], shadowed)),
        (shadowed, 52),
        *[(common, 60)] * 300,
    ]
    texts = [
        rng.choice(" \n").join(random_words(rng, 30) + words + random_words(rng, 30))
        for words, _ in cases
    ]
    cleaned = collect_rows(remove_repeated_passages(make_documents(spark, texts)))
    assert [row[2] for row in cleaned] == [removed for _, removed in cases]
    _assert_sound_and_complete(dict(enumerate(texts)), cleaned)


@pytest.mark.parametrize("fragments", [1, 40])
def test_removes_near_duplicate_when_earlier_fragments_contain_all_seeds(
    spark, fragments
):
    rng = random.Random(4)
    passage = random_words(rng, 52)
    fragment_docs = [passage[:45], passage[7:]]
    fragment_docs += [
        random_words(rng, 20) + words + random_words(rng, 20)
        for words in fragment_docs * (fragments - 1)
    ]
    texts = [
        " ".join(words)
        for words in (*fragment_docs, passage, [*passage[:26], "x", *passage[27:]])
    ]
    *earlier, (_, cleaned_text, removed_words, passages) = collect_rows(
        remove_repeated_passages(make_documents(spark, texts))
    )
    assert [row[1] for row in earlier] == texts[:-1]
    assert (cleaned_text, removed_words, [source_id for *_, source_id in passages]) == (
        "",
        52,
        [len(fragment_docs)],
    )


def test_detects_near_duplicate_despite_intervening_fragments(spark):
    rng = random.Random(6)
    passage = random_words(rng, 52)
    footer = random_words(rng, 46)
    fragment_docs = [
        random_words(rng, 20) + words + random_words(rng, 20)
        for words in (passage[:45], passage[7:]) * 10
    ]
    # Apart from the common footer, the last two pages share a single seed.
    endings = [random_words(rng, 4) for _ in range(10)]
    pages = [
        random_words(rng, 30) + footer + random_words(rng, 1) + ending
        for ending in (*endings, endings[-1])
    ]
    texts = [
        *fragment_docs[:10],
        passage,
        *fragment_docs[10:],
        [*passage[:26], "x", *passage[27:]],
        *pages,
    ]
    modified_rows = collect_rows(
        remove_repeated_passages(make_documents(spark, map(" ".join, texts))).filter(
            "removed_words > 0"
        )
    )
    assert [
        (doc_id, removed, spans[0].source_id)
        for doc_id, _, removed, spans in modified_rows
    ] == [(21, 52, 10), (32, 51, 31)]


def test_removes_near_duplicate_when_each_seed_first_occurs_in_another_document(spark):
    rng = random.Random(14)
    passage = random_words(rng, 60)
    seed_docs = [
        random_words(rng, 25) + list(seed) + random_words(rng, 25)
        for seed in ngrams(passage, 4)
    ]
    edited = [
        word if position % 10 != 5 else "x" for position, word in enumerate(passage)
    ]
    cleaned = remove_repeated_passages(
        make_documents(spark, map(" ".join, [*seed_docs, passage, edited]))
    )
    assert collect_rows(cleaned.filter("removed_words > 0"), "doc_id", "text") == [
        (len(seed_docs) + 1, "")
    ]


def test_fully_removes_duplicates_of_multi_section_document(spark):
    text = " ".join(random_words(random.Random(13), 70_000))
    cleaned = remove_repeated_passages(make_documents(spark, [text] * 50))
    assert collect_rows(cleaned, "doc_id", "removed_words") == [
        (n, 70_000 if n else 0) for n in range(50)
    ]


def test_preserves_short_match_surrounded_by_common_words(spark, corpus_words):
    rng = random.Random(7)
    run = rng.choices(corpus_words, k=42)
    texts = [
        " ".join(
            rng.choices(corpus_words, k=80) + run + rng.choices(corpus_words, k=80)
        )
        for _ in range(200)
    ]
    assert collect_rows(
        remove_repeated_passages(make_documents(spark, texts)), "doc_id", "text"
    ) == list(enumerate(texts))


@pytest.fixture
def aligned(monkeypatch):
    """Record the number of chains passed to each alignment call."""
    counts, original_align = [], search._aligned

    def align_spy(chains, *args):
        counts.append(chains.count())
        return original_align(chains, *args)

    monkeypatch.setattr(search, "_aligned", align_spy)
    return counts


def test_overlapping_windows_are_not_aligned_individually(spark, aligned):
    passage = random_words(random.Random(12), 1000)
    fragments = [passage[start : start + 45] for start in range(0, 1000, 40)]
    texts = [
        " ".join(words)
        for words in (*fragments, passage, passage, ["again"] * 50, ["again"] * 1000)
    ]
    modified_rows = collect_rows(
        remove_repeated_passages(make_documents(spark, texts)).filter(
            "removed_words > 0"
        ),
        "doc_id",
        "text",
    )
    assert (
        modified_rows == [(len(texts) - 3, ""), (len(texts) - 1, "")]
        and aligned[1] < 50
    )


def test_shared_footer_does_not_trigger_all_pairs_alignment(
    spark, corpus_words, aligned
):
    rng = random.Random(8)
    footer = rng.choices(corpus_words, k=36)
    texts = [" ".join(rng.choices(corpus_words, k=60) + footer) for _ in range(20_000)]
    assert find_repeated_passages(make_documents(spark, texts)).isEmpty()
    assert len(texts) - 1 <= sum(aligned) < 2 * len(texts)


def test_repetitive_texts_produce_fewer_seed_pairs_than_words(spark, monkeypatch):
    pair_counts = []
    original_seed_pairs = shadows._seed_pairs

    def seed_pairs_spy(*args):
        pair_counts.append(original_seed_pairs(*args).count())
        return original_seed_pairs(*args)

    monkeypatch.setattr(shadows, "_seed_pairs", seed_pairs_spy)
    rng = random.Random(11)
    vocabulary = random_words(rng, 400)
    texts = [
        " ".join(word for word in rng.sample(vocabulary, 20) for _ in range(10))
        for _ in range(100)
    ]
    find_repeated_passages(make_documents(spark, texts))
    assert sum(pair_counts) < 200 * len(texts) / 2


def _brute_force_repeated_words(words, source, anchor_length):
    """Align exhaustively and return the word positions in passages that start and end with `anchor_length` matches."""
    matches = np.equal.outer(words, source)
    n, m = matches.shape
    starts = np.zeros((n + 1, m + 1), bool)
    starts[: n + 1 - anchor_length, : m + 1 - anchor_length] = np.all(
        [
            matches[k : n + 1 - anchor_length + k, k : m + 1 - anchor_length + k]
            for k in range(anchor_length)
        ],
        axis=0,
    )
    ends = np.roll(starts, (anchor_length, anchor_length), (0, 1))
    repeated = set()
    gap_costs = 9 * np.arange(m + 1)
    # Each word of either text scores 1 and each edit costs 10, so the score is zero at 80% identity.
    for start in np.flatnonzero(starts.any(axis=1)):
        row = np.where(starts[start], 0, -np.inf)
        for i in range(start, n):
            next_row = row - 9
            next_row[1:] = np.maximum(
                next_row[1:], row[:-1] + np.where(matches[i], 2, -8)
            )
            row = np.maximum.accumulate(next_row + gap_costs) - gap_costs
            if row.max() < -2 * (n - i):
                break
            if i + 1 - start >= 50 and (row[ends[i + 1]] >= 0).any():
                repeated.update(range(start, i + 1))
    return repeated


def test_detected_passages_agree_with_brute_force_alignment(spark, corpus_words):
    rng = random.Random(9)
    variants = [rng.choices(corpus_words, k=80) for _ in range(2)]
    for _ in range(22):
        edit_rate, parent = rng.choice([0, 0.05, 0.1, 0.18, 0.3]), rng.choice(variants)
        edits = (
            (
                [word]
                if rng.random() > edit_rate
                else rng.choices(corpus_words, k=rng.randrange(3))
            )
            for word in parent
        )
        variants.append(sum(edits, [])[rng.randrange(12) :][: rng.randint(45, 80)])
    rng.shuffle(variants)
    texts = [
        rng.choices(corpus_words, k=12) + words + rng.choices(corpus_words, k=12)
        for words in variants
    ]
    spans = collect_rows(
        find_repeated_passages(make_documents(spark, map(" ".join, texts))),
        "doc_id",
        "start",
        "end",
    )
    assert 5 < len({doc_id for doc_id, *_ in spans}) < len(texts) - 5
    for doc_id, words in enumerate(texts):
        detected = {
            position
            for span_doc_id, start, end in spans
            if span_doc_id == doc_id
            for position in range(start, end)
        }
        earlier = texts[:doc_id]
        required, allowed = (
            set().union(
                *(
                    _brute_force_repeated_words(words, other, length)
                    for other in earlier
                )
            )
            for length in (4, 1)
        )
        assert required <= detected <= allowed


def test_seeds_join_to_first_occurrence_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(seed_join, "BLOCK_WORDS", 300)
    monkeypatch.setattr(seed_join, "BUCKET_SEEDS", 100)
    rng = random.Random(10)
    texts = {
        doc_id: rng.choices("abcdef", k=rng.randint(4, 90))
        for doc_id in rng.sample(range(-(2**61), 2**61), 60)
    }
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(doc_id, " ".join(words)) for doc_id, words in texts.items()],
    )
    sections = split_into_sections(docs, shortest=4, overlap=10)
    first_positions, expected = {}, []
    for doc_id, section in collect_rows(sections, "doc_id", "section"):
        for position, seed in enumerate(
            ngrams(texts[doc_id], 4), section << POSITION_BITS
        ):
            if first_positions.setdefault(seed, position) < position:
                expected.append((position, first_positions[seed]))
    runs = [
        run
        for (row_runs,) in collect_rows(seed_join.repeated_runs(sections, 4), "runs")
        for run in row_runs
    ]
    assert [
        (run.place + n, run.source + n) for run in runs for n in range(run.length)
    ] == expected


def _make_near_duplicate_pair(rng, length, identity_pct, edit_pattern):
    """Return a source and a `length`-word copy with as many interior edits as `identity_pct` allows."""
    copy = random_words(rng, length)
    num_edits = length * (100 - identity_pct) // 100
    evenly_spaced = [length * n // (num_edits + 1) for n in range(1, num_edits + 1)]
    source = [[word] for word in copy]
    for i, position in enumerate(
        evenly_spaced
        if edit_pattern == "even"
        else rng.sample(range(1, length - 1), num_edits)
    ):
        new_words = random_words(rng, 1)
        source[position] = (
            (source[position] + new_words, [], new_words)[i % 3]
            if edit_pattern == "shifting"
            else new_words
        )
    return sum(source, []), copy


def test_detects_short_passages_down_to_minimum_identity(spark):
    rng = random.Random(5)
    cases = (
        list(
            product((50, 60, 75, 100), (80, 85, 90, 95), ("even", "random", "shifting"))
        )
        * 10
    )
    cases += [(length, 70, "even") for length in (50, 60, 75, 100)]
    passages = [
        words for case in cases for words in _make_near_duplicate_pair(rng, *case)
    ]
    texts = [
        " ".join(random_words(rng, 30) + words + random_words(rng, 30))
        for words in passages
    ]
    cleaned = collect_rows(remove_repeated_passages(make_documents(spark, texts)))
    removed = [row[2] for row in cleaned]
    assert [count >= 50 for count in removed[1::2]] == [
        identity_pct >= 80 for _, identity_pct, _ in cases
    ]
    assert not any(removed[::2])
    for text, (_, cleaned_text, *_) in zip(texts, cleaned, strict=True):
        assert (
            split_words(cleaned_text)[:30] == split_words(text)[:30]
            and split_words(cleaned_text)[-30:] == split_words(text)[-30:]
        )


@pytest.mark.parametrize(
    ("words", "identity", "run"),
    [(50, 0.8, 4), (50, 0.9, 8), (20, 0.8, 4), (50, 0.5, 1)],
)
def test_seed_length_is_derived_from_rules(words, identity, run):
    assert PassageRules(words, identity).sure_run == run


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    text = " ".join(random_words(random.Random(2), 60))
    input_rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (2, "other"),
        (3, None),
        (None, text),
    ]
    conflicting_columns = "cuts", "start", "seed", "passages", "text_hash"
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", input_rows), *conflicting_columns
    )
    cleaned = remove_repeated_passages(docs)
    assert cleaned.columns == [*docs.columns, "removed_words"]
    assert collect_rows(cleaned, "doc_id", "text") == [
        *input_rows[:2],
        *[(2, "")] * 2,
        *input_rows[4:],
    ]


def test_removes_spans_per_text_when_ids_are_duplicated(spark):
    rng = random.Random(3)
    first, second, third, padding, clean = (
        random_words(rng, length) for length in (60, 70, 52, 25, 90)
    )
    cases = [
        *(
            (1, words, words)
            for words in (first, second, padding + first, third[:45], third[7:], third)
        ),
        (2, first + padding, padding),
        (2, clean[:9] + second, clean[:9]),
        (2, clean, clean),
        (3, third, []),
    ]
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(doc_id, " ".join(words)) for doc_id, words, _ in cases],
    )
    actual = [
        (doc_id, split_words(text))
        for doc_id, text in collect_rows(
            remove_repeated_passages(docs), "doc_id", "text"
        )
    ]
    assert sorted(actual) == sorted((doc_id, words) for doc_id, _, words in cases)


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_has_optimal_score(seed):
    rng = random.Random(seed)
    reach = 20
    anchors = [
        (x, rng.randrange(40), rng.choice([1, 1, 2, 6]))
        for x in sorted(rng.sample(range(40), 25))
    ]

    def get_gaps(previous, current):
        return [
            start - (previous_start + previous[2] - 1)
            for previous_start, start in zip(previous[:2], current[:2])
        ]

    def score_anchor(anchor):
        return 2 * (reach + anchor[2] - 1)

    best_scores = {}
    for anchor in anchors:
        candidates = [
            score - sum(get_gaps(previous, anchor))
            for previous, score in best_scores.items()
            if min(get_gaps(previous, anchor)) > 0
        ]
        best_scores[anchor] = score_anchor(anchor) + max([0, *candidates])

    chains = list(chain_anchors(anchors, reach))
    assert sorted(sum(chains, [])) == anchors
    assert all(min(get_gaps(*pair)) > 0 for chain in chains for pair in pairwise(chain))
    assert sum(map(score_anchor, chains[0])) - sum(
        sum(get_gaps(*pair)) for pair in pairwise(chains[0])
    ) == max(best_scores.values())


@pytest.mark.parametrize(
    ("inserted", "expected"),
    [
        (3, [Alignment(0, 103, 0, 100, 3)]),
        (12, [Alignment(0, 112, 0, 100, 12)]),
        (13, [Alignment(0, 50, 0, 50, 0), Alignment(63, 113, 50, 100, 0)]),
    ],
)
def test_alignment_spans_only_short_insertions(inserted, expected):
    source = list(range(100))
    words = source[:50] + [-1] * inserted + source[50:]
    assert (
        align_chain(
            words, source, [(20, 20, 1), (80 + inserted, 80, 1)], PassageRules()
        )
        == expected
    )
