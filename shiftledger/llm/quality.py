"""Quality filtering: two fixed thresholds, then an isolation forest over the rule statistics.

The forest needs no per-statistic thresholds. It flags documents that few random splits isolate
from the good ones, and its anomaly score threshold is calibrated on labelled documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, xxhash64

from shiftledger.llm.frames import store, prefilter_texts, with_struct_fields
from shiftledger.llm.isolation_forest import IsolationForest
from shiftledger.llm.tasks import sliced_udf
from shiftledger.llm.text_statistics import COUNT_COLUMNS, count_statistics, rule_ratios
from shiftledger.llm.words import to_struct_array
from shiftledger.scaling.scratch import scratch_scope

SCORE_STEPS = 1000
_COUNT_FIELDS = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)


@dataclass(frozen=True)
class BaseRules:
    """Fixed thresholds that a document must meet regardless of its anomaly score."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        """Return a condition that is true when a row's statistics violate either threshold."""
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    """The base rules, the fitted forest, and the anomaly score at or above which a document is rejected."""

    rules: BaseRules
    forest: IsolationForest
    threshold: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rules: BaseRules = BaseRules(),
    n_trees: int = 200,
    rows_per_tree: int = 256,
    max_fit_rows: int = 20_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the documents that pass the rules and have a `(doc_id, quality)` label: 0 is bad, 1 good.

    The forest is trained on at most `max_fit_rows` examples, sampled by a seeded hash. The threshold
    minimizes misclassifications over all examples. If either class is missing, the forest rejects
    nothing. Null labels are ignored, and a document with multiple labels takes the lowest.
    """
    spark = docs.sparkSession
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    counts = sliced_udf(spark, _count_statistics, _COUNT_FIELDS)("text")
    with scratch_scope(spark):
        doc_stats = with_struct_fields(prefilter_texts(docs, doc_labels), counts).drop(
            "text"
        )
        examples = store(doc_stats.join(doc_labels, "doc_id")).filter(~rules.failed())
        sample = (
            examples.orderBy(xxhash64("doc_id", lit(seed)), *COUNT_COLUMNS)
            .limit(max_fit_rows)
            .toArrow()
        )
        ratios = rule_ratios({name: sample[name].to_numpy() for name in COUNT_COLUMNS})
        forest = IsolationForest.fit(
            ratios, sample["good"].to_numpy(), n_trees, rows_per_tree, seed
        )
        return QualityModel(rules, forest, _calibrate_threshold(examples, forest))


def evaluate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the counts from `text_statistics`, plus `anomaly_score`, `base_failed` and `kept`, without a shuffle.

    Rows are evaluated independently of their ids. Null or empty texts fail because they have no words, and
    long texts are not truncated. Existing output columns are replaced, and empty input returns an empty DataFrame.
    """
    compute_metrics = partial(_measure_quality, model.forest)
    metrics = sliced_udf(
        docs.sparkSession, compute_metrics, f"{_COUNT_FIELDS}, anomaly_score double"
    )("text")
    base_failed = model.rules.failed()
    is_accepted = ~base_failed & (col("anomaly_score") < model.threshold)
    return with_struct_fields(docs, metrics).withColumns(
        {"base_failed": base_failed, "kept": is_accepted}
    )


def _calibrate_threshold(examples: DataFrame, forest: IsolationForest) -> float:
    """Select the threshold with the fewest errors from a score histogram. Ties resolve to the middle candidate."""
    score = sliced_udf(
        examples.sparkSession, partial(_anomaly_scores, forest), "double", 1 << 16
    )(*COUNT_COLUMNS)
    histogram = examples.groupBy("good", floor(score * SCORE_STEPS)).count().collect()
    bad_counts, good_counts = np.zeros((2, SCORE_STEPS + 2), np.int64)
    for is_good, bin_index, count in histogram:
        (good_counts if is_good else bad_counts)[bin_index + 1] = count
    if not (good_counts.any() and bad_counts.any()):
        return math.inf
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2]) / SCORE_STEPS


def _count_statistics(texts: pa.Array) -> pa.Array:
    return to_struct_array(**count_statistics(texts))


def _anomaly_scores(forest: IsolationForest, *counts: pa.Array) -> pa.Array:
    counts_by_name = {
        name: values.to_numpy()
        for name, values in zip(COUNT_COLUMNS, counts, strict=True)
    }
    return pa.array(forest.scores(rule_ratios(counts_by_name)))


def _measure_quality(forest: IsolationForest, texts: pa.Array) -> pa.Array:
    counts = count_statistics(texts)
    return to_struct_array(**counts, anomaly_score=forest.scores(rule_ratios(counts)))
