"""Group spelling variants by mapping rare words to a much more frequent neighbour at edit distance 1.

The vocabulary is grouped by a blocking key into sorted lists, which `sorted_scan` searches. If two
neighbours first differ between positions `low` and `high`, they share the prefix and suffix outside that
range (the `frame` column). Each list therefore holds the words of one length, or one character longer,
with the same range and `frame`, and every pair of neighbours belongs to exactly one list. The initial
ranges are the two halves of the word. Oversized lists have their range bisected again, so a common
prefix or suffix cannot cause task skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    substring,
    when,
)

from shiftledger.llm.arrays import integer_divide
from shiftledger.llm.frames import fold_case, store, stores_result
from shiftledger.llm.sorted_scan import find_single_edit_pairs
from shiftledger.llm.tasks import sliced_map
from shiftledger.llm.words import counts_to_offsets, offsets_to_group_ids
from shiftledger.scaling.joins import lookup_join

# Limits on the work per list. They affect only how comparisons are partitioned, never the result.
MAX_LIST_WORDS = 2000
MAX_RANGE_LETTERS = 256

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_BLOCKING_KEY = ["size", "low", "high", "frame"]


@dataclass(frozen=True)
class SpellingRules:
    """Thresholds for which words are included and when one counts as a variant of another.

    Attributes:
        min_letters: Minimum word length in code points. Shorter words have too many unrelated neighbours.
        min_count: Minimum number of occurrences of a word.
        dominance: Minimum frequency ratio of a canonical form to its variant.
    """

    min_letters: int = 7
    min_count: int = 2
    dominance: int = 10

    def __post_init__(self) -> None:
        if self.dominance <= 1:
            raise ValueError(
                "dominance must exceed 1, or two words could be each other's form"
            )


def extract_words(docs_df: DataFrame, min_letters: int = 1) -> DataFrame:
    """Return `(doc_id, word)` for every run of at least `min_letters` Latin letters in `text`, with A-Z lowercased."""
    words = explode(
        regexp_extract_all("text", lit(f"{_LETTER_PATTERN}{{{min_letters},}}+"), 0)
    )
    return docs_df.select("doc_id", words.alias("word")).withColumn(
        "word", fold_case("word")
    )


@stores_result
def group_spelling_variants(
    occurrences: DataFrame, rules: SpellingRules = SpellingRules()
) -> DataFrame:
    """Return `(word, form, root, n, n_near, form_n)` for each distinct `word` of sufficient length and frequency.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution; `n_near`
    is the neighbour count. A word's canonical `form` is its most frequent neighbour, with ties going to the
    first in code-point order. If that neighbour does not meet `rules.dominance`, `form` and `form_n` are
    null. `root` is the last word in the chain of forms.

    Each row is one occurrence, so duplicate rows are counted. Null words and all other columns are ignored.
    Words are compared in full regardless of length, and empty input yields empty output.
    """
    words_df = occurrences.select("word").filter(length("word") >= rules.min_letters)
    vocabulary_df = store(
        words_df.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(col("n") >= rules.min_count)
    )

    matches_df = sliced_map(
        _build_sorted_lists(vocabulary_df),
        _find_neighbours,
        "word string, n_near bigint, best string, best_n bigint",
    )
    best_neighbour = F.min(struct(-col("best_n"), "best", "best_n"))
    neighbours_df = matches_df.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), best_neighbour.alias("top")
    )
    form = when(col("top.best_n") >= rules.dominance * col("n"), col("top"))
    forms_df = vocabulary_df.join(neighbours_df, "word", "left").withColumns(
        {"form": form["best"], "form_n": form["best_n"]}
    )
    forms_df = store(forms_df.drop("top").fillna({"n_near": 0}))

    with_roots_df = forms_df.join(_resolve_roots(forms_df), "word", "left").withColumn(
        "root", coalesce("root", "word")
    )
    return with_roots_df.select("word", "form", "root", "n", "n_near", "form_n")


def _build_sorted_lists(vocabulary_df: DataFrame) -> DataFrame:
    """Return `(size, low, high, members)` per list, sorting members by `middle` (the word without its `frame`)."""
    sizes = explode(array(length("word"), length("word") - 1))
    entries_df = _bisect_ranges(
        vocabulary_df.withColumn("size", sizes).withColumns(
            {"low": lit(0), "high": col("size") + 1}
        )
    )
    range_width = col("high") - col("low")
    count = col("count")
    completed_dfs = []
    is_oversized = ((count > MAX_LIST_WORDS) & (range_width > 1)) | (
        (count > 1) & (range_width > MAX_RANGE_LETTERS)
    )
    while not (
        oversized_df := store(
            entries_df.groupBy(_BLOCKING_KEY).count().filter(is_oversized)
        )
    ).isEmpty():
        completed_dfs.append(
            lookup_join(entries_df, oversized_df, _BLOCKING_KEY, "left_anti")
        )
        entries_df = store(
            _bisect_ranges(
                lookup_join(entries_df, oversized_df, _BLOCKING_KEY, "left_semi")
            )
        )

    middle = substring("word", col("low") + 1, length("word") - length("frame")).alias(
        "middle"
    )
    members = sort_array(collect_list(struct(middle, "word", "n"))).alias("members")
    lists_df = (
        reduce(DataFrame.unionByName, completed_dfs, entries_df)
        .groupBy(_BLOCKING_KEY)
        .agg(members)
    )
    return lists_df.filter(F.size("members") > 1).drop("frame")


def _bisect_ranges(entries_df: DataFrame) -> DataFrame:
    """Split each entry into one row per non-empty half of its range, with the surrounding prefix and suffix as `frame`."""
    low, high = col("low"), col("high")
    mid = integer_divide(low + high, 2).cast("int")
    halves = array(
        *(
            struct(start.alias("low"), end.alias("high"))
            for start, end in ((low, mid), (mid, high))
        )
    )
    affixes = concat(left("word", low), right("word", col("size") - high))
    return (
        entries_df.select("word", "n", "size", inline(halves))
        .filter(low < high)
        .withColumn("frame", affixes)
    )


def _find_neighbours(lists: pa.RecordBatch) -> list[pa.Array]:
    """For each word with neighbours in its list, return the neighbour count and the most frequent one with its frequency."""
    middles, words, counts = lists["members"].flatten().flatten()
    list_offsets = counts_to_offsets(lists["members"].value_lengths().to_numpy())
    size, high = (
        lists[name].to_numpy()[offsets_to_group_ids(list_offsets)]
        for name in ("size", "high")
    )
    is_query = pc.utf8_length(words).to_numpy() == size
    query_idx, candidate_idx, is_append = find_single_edit_pairs(
        middles.to_pylist(), list_offsets, is_query
    )
    # Appending a character to `middle` is an edit at `high`, which belongs to the next range if there is one.
    in_range = ~is_append | (high > size)[query_idx]
    query_idx = query_idx[in_range]
    candidate_idx = candidate_idx[in_range]
    is_longer = ~is_query[candidate_idx]
    word_idx = np.append(query_idx, candidate_idx[is_longer])
    neighbour_idx = np.append(candidate_idx, query_idx[is_longer])

    order = pc.sort_indices(
        pa.table({"n": counts, "word": words}),
        [("n", "descending"), ("word", "ascending")],
    )
    best_idx = np.full(len(words), len(words))
    np.minimum.at(best_idx, word_idx, np.argsort(order.to_numpy())[neighbour_idx])
    word_idx, neighbour_counts = np.unique(word_idx, return_counts=True)
    best_idx = order.take(best_idx[word_idx])
    return [
        words.take(word_idx),
        pa.array(neighbour_counts),
        words.take(best_idx),
        counts.take(best_idx),
    ]


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Return `(word, root)` for each word with a canonical form, using pointer doubling.

    Chains are short because counts grow geometrically along them, and each iteration halves their length.
    """
    links_df = forms_df.dropna(subset="form").select("word", col("form").alias("root"))
    while True:
        joined_df = store(
            lookup_join(links_df, links_df.toDF("root", "onward"), ["root"])
        )
        links_df = joined_df.select("word", coalesce("onward", "root").alias("root"))
        if joined_df.dropna(subset="onward").isEmpty():
            return links_df
