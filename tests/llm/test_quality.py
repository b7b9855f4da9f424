"""Tests for rule statistics against reference counts, and for the isolation forest against held-out labels."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shiftledger.llm import queries
from shiftledger.llm.isolation_forest import IsolationForest
from shiftledger.llm.quality import fit_quality_model, evaluate_quality
from shiftledger.llm.tables import DOCUMENTS, LABELS
from shiftledger.llm.text_statistics import COUNT_COLUMNS, count_statistics
from shiftledger.queries.context import read
from tests.llm.support import (
    make_documents,
    random_words,
    read_texts,
    ngrams,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_rows


def _reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(ngrams(words, 3))
    repeated = {
        start + i
        for start, trigram in enumerate(ngrams(words, 3))
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_and_base_rules_match_reference(spark, corpus):
    actual = collect_rows(queries.quality_verdicts(spark, corpus))
    counts = [
        (doc_id, *_reference_counts(text))
        for doc_id, text in sorted(read_texts(corpus).items())
    ]
    assert [row[:7] for row in actual] == [
        (*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in counts
    ]
    assert not any(failed and kept for *_, failed, kept, _ in actual)


def test_batched_statistics_respect_document_boundaries():
    rng = random.Random(2)
    parts = [
        "a",
        "A",
        "é#",
        "a long word of " + "x" * 20,
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x00",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(2000)] + [
        "a b c\n" * 100_000
    ]
    stats = count_statistics(pa.array(texts))
    assert list(zip(*(stats[name].tolist() for name in COUNT_COLUMNS[:5]))) == list(
        map(_reference_counts, texts)
    )


def test_model_classifies_held_out_documents(spark, data_dir, capsys):
    docs = read(spark, data_dir, DOCUMENTS)
    labels = read(spark, data_dir, LABELS)
    model = fit_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    held_out = (
        evaluate_quality(docs, model)
        .filter("NOT base_failed")
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
    )
    confusion = Counter(collect_rows(held_out, "quality", "kept"))
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] < 0.1 * confusion[0, False]
    )
    assert (
        fit_quality_model(
            docs.repartition(5), labels.filter("doc_id % 2 = 0")
        ).threshold
        == model.threshold
    )

    evaluate_quality(docs, model).filter("kept").explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


@pytest.mark.parametrize("quality", [0, 1, None])
def test_single_class_labels_fall_back_to_base_rules(spark, quality):
    rng = random.Random(3)
    docs = make_documents(
        spark,
        [" ".join(random_words(rng, length)) for length in (49, 50, 80)]
        + ["| a b c " * 30],
    )
    model = fit_quality_model(
        docs, make_df(spark, LABELS, [(n, quality) for n in (0, 1, 1, 2, 3, 9, None)])
    )
    edge_case_df = with_conflicting_columns(
        docs.union(docs).union(docs.selectExpr("NULL", "text")),
        "kept",
        "n_words",
        "record",
    )
    scored_df = evaluate_quality(edge_case_df, model)
    assert model.threshold == math.inf and "record" in scored_df.columns
    assert collect_rows(scored_df, "n_words", "kept") == sorted(
        [(49, False), (50, True), (80, True), (120, False)] * 3
    )


def test_detects_outliers_in_large_cluster():
    rng = np.random.default_rng(4)
    inliers = rng.normal(0, 1, (700, 3))
    outliers = rng.normal(0, 0.1, (300, 3)) + [40, 0, 0]
    forest = IsolationForest.fit(
        np.vstack([inliers, outliers]), np.arange(1000) < 700, 50, 256, seed=0
    )
    assert forest.scores(outliers).min() > np.quantile(forest.scores(inliers), 0.99)
    assert forest.scores(np.array([[0, 9, -9.0]]))[0] > np.quantile(
        forest.scores(inliers), 0.99
    )


def _path_length(forest, tree, row, inliers, node=1):
    """Count splits until at most one inlier shares the row's node, adding the expected remainder at maximum depth."""
    if len(inliers) <= 1 or node >= forest.cuts.shape[1]:
        return sum(2 / size for size in range(2, len(inliers) + 1))
    feature = forest.features[tree, node]
    threshold = forest.cuts[tree, node]
    child_inliers = [
        inlier
        for inlier in inliers
        if (inlier[feature] > threshold) == (row[feature] > threshold)
    ]
    return 1 + _path_length(
        forest, tree, row, child_inliers, 2 * node + int(row[feature] > threshold)
    )


def test_scores_match_reference_path_lengths():
    rng = np.random.default_rng(5)
    train = rng.normal(0, 1, (60, 3))
    is_inlier = rng.random(60) < 0.8
    unseen = rng.normal(0, 3, (20, 3))
    forest = IsolationForest.fit(train, is_inlier, 10, 64, seed=1)
    avg_path_length = sum(2 / size for size in range(2, is_inlier.sum() + 1))
    samples = np.vstack([train, unseen])
    lengths = [
        [_path_length(forest, tree, row, train[is_inlier]) for tree in range(10)]
        for row in samples
    ]
    assert forest.scores(samples) == pytest.approx(
        2 ** -(np.mean(lengths, axis=1) / avg_path_length)
    )


def test_threshold_minimizes_classification_errors(spark, data_dir):
    docs = read(spark, data_dir, DOCUMENTS)
    # Flip every seventh label so that no threshold separates the classes perfectly.
    labels = read(spark, data_dir, LABELS).selectExpr(
        "doc_id", "IF(doc_id % 7 = 0, 1 - quality, quality) AS quality"
    )
    scored_df = evaluate_quality(
        docs, fit_quality_model(docs, labels, max_fit_rows=100)
    ).filter("NOT base_failed")
    quality, score, kept = np.array(
        collect_rows(
            scored_df.join(labels, "doc_id"), "quality", "anomaly_score", "kept"
        )
    ).T
    assert (
        0
        < np.sum(kept != quality)
        == min(np.sum((score < step / 1000) != quality) for step in range(1002))
    )
