"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from shiftledger.llm import near_duplicates, queries, queries_sql
from shiftledger.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from shiftledger.llm.superminhash import compute_signatures
from shiftledger.llm.words import GOLDEN_RATIO_64, counts_to_offsets, mix64
from shiftledger.scaling import joins
from tests.llm.support import (
    make_documents,
    replace_random_words,
    random_words,
    run_sql,
    ngrams,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_table, make_df, collect_rows


def _assert_matches_reference(spark, folder):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, folder)
    assert_same_table(queries.near_duplicate_groups(spark, folder).toArrow(), expected)


def _brute_force_components(texts, percent):
    shingle_ids, bitsets = {}, []
    for text in texts:
        shingles = set(ngrams(split_words(text, fold_case=True), 5))
        bitsets.append(
            sum(
                1 << shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in shingles
            )
        )
    component_ids = list(range(len(texts)))
    for a, b in combinations(component_ids[:], 2):
        if component_ids[a] == component_ids[b]:
            continue
        if (
            100 * (bitsets[a] & bitsets[b]).bit_count()
            >= percent * (bitsets[a] | bitsets[b]).bit_count()
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return list(enumerate(component_ids))


def _make_templated_texts(count):
    """Generate texts from a 300-word template whose 20 fields each take one of two values, so no shingle is rare."""
    rng = random.Random(7)
    template = random_words(rng, 300)
    field_values = {position: random_words(rng, 2) for position in range(7, 300, 15)}
    return [
        " ".join(
            rng.choice(field_values.get(n, [word])) for n, word in enumerate(template)
        )
        for _ in range(count)
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record how many candidate pairs have their full shingle sets fetched in each verification call."""
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    return pair_counts


def _reference_signature(elements, size):
    signature = [2**64 - 1] * size
    for seed in mix64(elements):
        permutation = list(range(size))
        for rank, bits in enumerate(
            mix64(
                seed + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).tolist()
        ):
            swap_index = rank + ((bits >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | bits & 0xFFFF_FFFF
            )
    return signature


def test_groups_match_all_pairs_reference(spark, corpus):
    _assert_matches_reference(spark, corpus)


def test_variants_near_threshold_match_reference_without_broadcast_joins(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    rng = random.Random(1)
    variants = [random_words(rng, 150)]
    for _ in range(300):
        variants.append(
            replace_random_words(rng, rng.choice(variants), rng.randint(1, 4))[
                : rng.randint(140, 160)
            ]
        )
    # The base document has 100 shingles; its prefix shares 85 of them and its suffix shares 84.
    base_doc = random_words(rng, 104)
    short_docs = [["a"], ["A"], ["a", "a"], ["a"] * 5, ["a"] * 9, ["é"], ["É"]]
    long_doc = random_words(rng, 20_000)
    texts = [
        " ".join(words)
        for words in [
            *variants,
            base_doc,
            base_doc[:89],
            base_doc[16:],
            *short_docs,
            long_doc,
            long_doc[900:],
        ]
    ]
    rng.shuffle(texts)
    _assert_matches_reference(
        spark,
        write_corpus(
            tmp_path, documents=[(7 * n - 500, text) for n, text in enumerate(texts)]
        ),
    )


def test_finds_non_hub_matches_without_comparing_all_pairs_in_bucket(spark, compared):
    # Documents built from the same template share buckets, but each is a near-duplicate only of its own copy.
    rng = random.Random(2)
    template = random_words(rng, 400)
    base_docs = [template + random_words(rng, 60) for _ in range(300)]
    texts = [
        " ".join(words)
        for base_doc in base_docs
        for words in (base_doc, base_doc + ["twin"])
    ]
    groups = group_near_duplicates(
        make_documents(spark, texts), near_duplicates.SimilarityConfig(signature_size=4)
    )
    assert collect_rows(groups, "doc_id", "component_id") == [
        (n, n - n % 2) for n in range(600)
    ]
    assert compared[-1] > 0 and sum(compared) < 5 * len(texts)


@pytest.mark.parametrize("count", [1600, 6400])
def test_templated_texts_are_grouped_exactly_with_linear_comparison_count(
    spark, compared, count
):
    texts = _make_templated_texts(count)
    groups = group_near_duplicates(
        make_documents(spark, texts), queries.NEAR_DUPLICATE_CONFIG
    )
    assert collect_rows(groups, "doc_id", "component_id") == _brute_force_components(
        texts, queries.NEAR_DUPLICATE_CONFIG.percent
    )
    assert sum(compared) < 6 * count


def test_salted_join_spreads_skewed_shingle_across_partitions_and_keeps_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "STRIPE_ROWS", 4)
    input_rows = [
        (shingle, n, 9, 9)
        for shingle, frequency in enumerate((120, 3, 1))
        for n in range(frequency)
    ]
    classes = make_df(
        spark,
        "shingle bigint, component_id bigint, size bigint, remain bigint",
        input_rows,
    )
    joined = near_duplicates._salted_join(
        classes, near_duplicates._with_other_prefix(classes)
    )
    expected = [
        (left[0], left[1], right[1])
        for left in input_rows
        for right in input_rows
        if left[0] == right[0]
    ]
    assert (
        collect_rows(joined, "shingle", "component_id", "other_component_id")
        == expected
    )
    assert max(
        count for _, count in collect_rows(joined.groupBy(spark_partition_id()).count())
    ) < 0.6 * len(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(3), 60))
    input_rows = [
        (5, text),
        (5, text),
        (9, f"{text} more"),
        *[(None, text)] * 2,
        (1, None),
        (2, ""),
        (3, "other"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", input_rows),
        "kept",
        "fingerprint",
        "bucket",
        "low",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_rows(
        deduplicated, "doc_id"
    ) == [(1,), (2,), (3,), (5,), (None,), (None,)]


def test_duplicate_doc_id_does_not_merge_groups_or_drop_distinct_text(spark):
    rng = random.Random(6)
    first, second = (" ".join(random_words(rng, 60)) for _ in range(2))
    input_rows = [(3, first), (5, f"{first} more"), (5, second), (7, f"{second} more")]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", input_rows),
        "text_hash",
        "dropped",
        "serial",
    )
    assert collect_rows(group_near_duplicates(docs), "doc_id", "component_id") == [
        (3, 3),
        (5, 3),
        (5, 5),
        (7, 5),
    ]
    assert collect_rows(drop_near_duplicates(docs), "doc_id", "text") == [
        (3, first),
        (5, second),
    ]


def test_early_termination_does_not_change_signatures():
    sizes = np.array([1, 0, 2, 5, 40, 300])
    elements = np.random.default_rng(4).integers(0, 2**64, sizes.sum(), np.uint64)
    offsets = counts_to_offsets(sizes)
    expected = [
        _reference_signature(members, 16)
        for members in np.split(elements, offsets[1:-1])
    ]
    assert compute_signatures(elements, offsets, 16).tolist() == expected


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    num_pairs, size = 600, 64
    unions = np.random.default_rng(5).integers(0, 2**64, (num_pairs, 40), np.uint64)
    offsets = counts_to_offsets(np.full(num_pairs, 30))
    first, second = (
        compute_signatures(part.ravel(), offsets, size)
        for part in (unions[:, :30], unions[:, 10:])
    )
    estimates = (first == second).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.01)
        and estimates.var() < 0.7 * 0.25 / size
    )
