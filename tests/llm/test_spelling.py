"""Tests for spelling variant grouping against a brute-force reference. The misspellings are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from shiftledger.llm import spelling
from shiftledger.llm.sorted_scan import find_single_edit_pairs
from shiftledger.llm.spelling import (
    SpellingRules,
    group_spelling_variants,
    extract_words,
)
from shiftledger.llm.words import counts_to_offsets
from tests.llm.support import make_documents, with_conflicting_columns
from tests.support import make_df, collect_rows

PERMISSIVE_RULES = SpellingRules(min_letters=1, min_count=1, dominance=3)


def expected_variants(counts, rules):
    """Compute the expected rows for a word `Counter` by checking every single-character deletion and substitution."""
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= rules.min_letters and n >= rules.min_count
    }
    neighbors = defaultdict(set)
    substitution_groups = defaultdict(set)
    for word in counts:
        for position in range(len(word)):
            prefix = word[:position]
            suffix = word[position + 1 :]
            substitution_groups[prefix, suffix].add(word)
            if prefix + suffix in counts:
                neighbors[word].add(prefix + suffix)
                neighbors[prefix + suffix].add(word)
    for words in substitution_groups.values():
        for word in words:
            neighbors[word] |= words - {word}
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= rules.dominance * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def _edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def _make_word_occurrences(spark, counts):
    return make_df(spark, "word string", [(word,) for word in counts.elements()])


@pytest.mark.parametrize("seed", range(10))
def test_sorted_scan_matches_brute_force_edit_distance(seed):
    rng = random.Random(seed)
    sizes = [rng.randrange(7) for _ in range(6)]
    word_lists = [
        sorted(
            {
                "".join(rng.choices("ab\0😀", k=size + rng.randrange(2)))
                for _ in range(50)
            }
        )
        for size in sizes
    ]
    words = sum(word_lists, [])
    offsets = counts_to_offsets([len(word_list) for word_list in word_lists])
    is_query = np.array(
        [
            len(word) == size
            for size, word_list in zip(sizes, word_lists)
            for word in word_list
        ]
    )
    expected = [
        (query, candidate, words[candidate].startswith(words[query]))
        for start, end in zip(offsets, offsets[1:])
        for query, candidate in product(range(start, end), repeat=2)
        if is_query[query] and _edit_distance(words[query], words[candidate]) == 1
    ]
    assert sorted(zip(*find_single_edit_pairs(words, offsets, is_query))) == expected


def test_selects_forms_and_roots_by_frequency(spark):
    counts = Counter(
        separate=2000,
        seperate=200,
        seperat=20,
        seprat=5,
        sepperat=2,
        separates=201,
        colouring=30,
        coloaring=30,
    )
    counts += Counter({"coloring": 3, "unheard": 1, "solitary": 2, None: 4, "": 4})
    input_df = with_conflicting_columns(
        _make_word_occurrences(spark, counts), "n", "form", "root", "frame", "size"
    )
    assert collect_rows(group_spelling_variants(input_df)) == [
        ("coloaring", None, "coloaring", 30, 2, None),
        ("coloring", "coloaring", "coloaring", 3, 2, 30),
        ("colouring", None, "colouring", 30, 2, None),
        ("separate", None, "separate", 2000, 2, None),
        ("separates", None, "separates", 201, 1, None),
        ("seperat", "seperate", "separate", 20, 2, 200),
        ("seperate", "separate", "separate", 200, 2, 2000),
        ("sepperat", "seperat", "separate", 2, 1, 20),
        ("solitary", None, "solitary", 2, 0, None),
    ]


def test_splitting_oversized_lists_and_long_words_preserves_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(spelling, "MAX_LIST_WORDS", 20)
    rng = random.Random(1)
    stems = ["".join(rng.choices("aéｚ😀", k=rng.randint(1, 6))) for _ in range(1500)]
    long = "ab" * 900
    words = [
        *stems,
        *(f"common{stem}" for stem in stems[:400]),
        long,
        long + "b",
        long[1:],
        long[:700] + long[701:],
    ]
    counts = Counter({word: rng.choice([1, 1, 2, 3, 9, 27]) for word in words})
    assert collect_rows(
        group_spelling_variants(_make_word_occurrences(spark, counts), PERMISSIVE_RULES)
    ) == expected_variants(counts, PERMISSIVE_RULES)
    word_lists = spelling._build_sorted_lists(
        make_df(spark, "word string, n bigint", counts.items())
    )
    assert word_lists.filter("size(members) > 20").isEmpty()


def test_input_without_words_returns_no_rows(spark):
    assert group_spelling_variants(
        extract_words(make_documents(spark, [None, "", "12 34"]))
    ).isEmpty()


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    docs = make_documents(spark, ["Straße's ÉTÉ×Été ab2Cde āĀword", "x" * 100_000])
    assert collect_rows(extract_words(docs, 3)) == [
        (0, "cde"),
        (0, "straße"),
        (0, "word"),
        (0, "ÉtÉ×Été"),
        (1, "x" * 100_000),
    ]
