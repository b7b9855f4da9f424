"""Find the source of a duplicated passage whose seeds first occur elsewhere.

Earlier fragments, such as a footer or a quoted sentence, can contain the first occurrence of every seed
in a passage and so shadow its real source. A self-join on such a seed would be quadratic. Instead, three
kinds of longer join keys are built from the remaining text, and each is again joined only to its first
occurrence:

- A passage-length window in which nearly all seeds are repeats. This finds every exact duplicate.
- A phrase twice the seed length whose seeds are all repeats but have different sources. In a very
  large corpus most seeds have occurred before by chance, but such phrases have not.
- A fragment's seed paired with any other repeated seed within `reach`. Out of a million pages with
  the same footer, only those that also share other content are joined.

A seed is identified by the position of its first occurrence, so the text is never rescanned.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from shiftledger.llm.frames import store
from shiftledger.llm.passage_rules import PassageRules
from shiftledger.llm.runs import Runs
from shiftledger.llm.sections import POSITION_BITS, WORDS_PER_SECTION, section_of
from shiftledger.llm.tasks import sliced_map
from shiftledger.llm.words import (
    in_any_range,
    concat_ranges,
    find_run_offsets,
    hash_windows,
)
from shiftledger.scaling.joins import lookup_join, semi_join

_FRAGMENT, _NEIGHBOUR, _WINDOW = range(3)
# The range join between runs and the seeds they contain is binned into pages of 2**_PAGE_BITS positions.
_PAGE_BITS = 6
# Slices are kept small because their runs are expanded into seeds, at most _SLICE_SEEDS at a time.
_SLICE_BYTES, _SLICE_SEEDS = 1 << 16, 1 << 20


def find_shadowed_runs(
    runs_df: DataFrame, cuts_df: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return `(section, runs)` pointing to later sources, given the runs that point to first occurrences.

    `cuts_df` holds the `(place, n_words)` of the passages found so far. Their words are excluded.
    """
    section_cuts_df = cuts_df.groupBy(section_of("place").alias("section")).agg(
        collect_set(struct("*")).alias("cuts")
    )
    schema = "kind tinyint, seed bigint, place bigint, length bigint"
    candidates_df = store(
        sliced_map(
            runs_df.join(section_cuts_df, "section", "left"),
            partial(_extract_fragments_and_seeds, rules),
            schema,
            _SLICE_BYTES,
        )
    )

    is_window = col("kind") == _WINDOW
    windows_df = candidates_df.filter(is_window).select(
        col("seed").alias("key"), array(_extent(col)).alias("extents")
    )
    keys_df = store(
        windows_df.union(
            _seed_pairs(_find_run_heads(candidates_df.filter(~is_window)), rules.reach)
        )
    )
    sources_df = keys_df.groupBy("key").agg(
        F.min("extents").alias("sources"), count("*").alias("holders")
    )
    intersections = zip_with("extents", "sources", _intersect_runs)
    matches_df = lookup_join(
        keys_df, sources_df.filter("holders > 1"), ["key"], "inner"
    ).select(inline(intersections))
    cross_section_df = matches_df.filter(section_of("place") != section_of("source"))
    sorted_runs = sort_array(collect_set(struct("place", "source", "length")))
    return cross_section_df.groupBy(section_of("place").alias("section")).agg(
        sorted_runs.alias("runs")
    )


def _extent(get_field: Callable[[str], Column]) -> Column:
    return struct(
        get_field("place").alias("place"), get_field("length").alias("length")
    )


def _intersect_runs(own: Column, source: Column) -> Column:
    length = least(own["length"], source["length"])
    return struct(
        own["place"].alias("place"),
        source["place"].alias("source"),
        length.alias("length"),
    )


def _find_run_heads(runs_df: DataFrame) -> DataFrame:
    """Return every occurrence of each head (a seed that starts some run), with the remaining `length` of its run.

    Any span shared by two texts starts with a head, so a head represents all seeds up to the next one.
    """
    heads = runs_df.select(col("seed").alias("head")).distinct()
    last_seed = col("seed") + col("length") - 1
    head_offset = col("head") - col("seed")
    pages = explode(
        sequence(shiftright("seed", _PAGE_BITS), shiftright(last_seed, _PAGE_BITS))
    )
    joined_df = runs_df.withColumn("page", pages).join(
        heads.withColumn("page", shiftright("head", _PAGE_BITS)), "page"
    )
    repeats_df = joined_df.filter(col("head").between(col("seed"), last_seed)).select(
        "kind",
        "head",
        (col("place") + head_offset).alias("place"),
        (col("length") - head_offset).alias("length"),
    )
    # A head can be part of a shared pair only if it occurs at least twice in sections with fragments.
    fragments_df = runs_df.filter(col("kind") == _FRAGMENT).select(
        section_of("place").alias("section")
    )
    first_occurrences_df = semi_join(
        heads.withColumn("section", section_of("head")), fragments_df, ["section"]
    )
    occurrences_df = store(
        repeats_df.union(
            first_occurrences_df.select(
                lit(_NEIGHBOUR), "head", "head", lit(WORDS_PER_SECTION)
            )
        )
    )
    return lookup_join(
        occurrences_df,
        occurrences_df.groupBy("head").count().filter("count > 1"),
        ["head"],
        "left_semi",
    )


def _seed_pairs(heads: DataFrame, reach: int) -> DataFrame:
    """Return `(key, extents)` for head pairs within `reach` that involve a fragment and do not first occur together."""

    def is_valid_pair(other: Column) -> Column:
        in_fragment = (col("kind") == _FRAGMENT) | (other["kind"] == _FRAGMENT)
        return in_fragment & ~(other["head"] - col("head")).between(1, reach)

    lookahead_window = (
        Window.partitionBy(section_of("place")).orderBy("place").rangeBetween(1, reach)
    )
    lookahead_df = heads.withColumn(
        "next", collect_list(struct(*heads.columns)).over(lookahead_window)
    )
    pairs_df = lookahead_df.withColumn("next", explode(F.filter("next", is_valid_pair)))
    extents = array(_extent(col), _extent(col("next").getField))
    return pairs_df.select(
        xxhash64("head", "next.head").alias("key"), extents.alias("extents")
    )


def _extract_fragments_and_seeds(
    rules: PassageRules, rows: pa.RecordBatch
) -> list[pa.Array]:
    """Extract fragments outside the cuts, their neighbouring runs, and windows and phrases (with their hash as `seed`)."""
    input_runs = Runs.of_lists(rows["runs"])
    if input_runs.length.sum() > _SLICE_SEEDS:
        halves = _extract_fragments_and_seeds(
            rules, rows[: len(rows) // 2]
        ), _extract_fragments_and_seeds(rules, rows[len(rows) // 2 :])
        return [pa.concat_arrays(column) for column in zip(*halves, strict=True)]
    positions, sources = input_runs.matches()
    cut_starts, cut_lengths = (
        field.to_numpy() for field in rows["cuts"].flatten().flatten()
    )
    is_uncut = ~in_any_range(
        positions, cut_starts - rules.sure_run + 1, cut_starts + cut_lengths
    )
    positions = positions[is_uncut]
    sources = sources[is_uncut]

    runs = Runs.of_matches(positions, sources).without_echoes(rules.reach)
    fragments, _ = runs.clusters(rules.sure_run, rules.reach, rules.evidence)
    kinds = np.full(len(runs.place), _NEIGHBOUR)
    kinds[fragments] = _FRAGMENT
    ends = runs.place + runs.length
    search_ranges = runs.place[fragments] - rules.reach, ends[fragments] + rules.reach
    is_nearby = in_any_range(runs.place, *search_ranges) | in_any_range(
        ends, *search_ranges
    )
    nearby_runs = runs.take(is_nearby)

    window_width = rules.window_seeds
    phrase_width = rules.evidence - rules.sure_run + 1
    windows = _hash_windows(positions, sources, window_width, phrase_width - 1)
    parts = [
        (kinds[is_nearby], nearby_runs.source, nearby_runs.place, nearby_runs.length)
    ]
    for width, (starts, hashes) in (
        (window_width, windows),
        (phrase_width, _hash_phrases(runs, phrase_width)),
    ):
        parts.append(
            (np.full(len(starts), _WINDOW), hashes, starts, np.full(len(starts), width))
        )
    return [pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)]


def _hash_phrases(runs: Runs, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and hash of each window of `width` repeated seeds that spans more than one run."""
    starts, hashes = _hash_windows(*runs.matches(), width, 0)
    long_runs = runs.take(runs.length >= width)
    is_multi_run = ~in_any_range(
        starts, long_runs.place, long_runs.place + long_runs.length - width + 1
    )
    return starts[is_multi_run], hashes[is_multi_run]


def _hash_windows(
    positions: np.ndarray, sources: np.ndarray, width: int, max_new_seeds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and hash of each window of `width` seeds in which at most `max_new_seeds` are not repeats.

    With more new seeds than that, those seeds alone would already match any duplicate to the window.
    """
    min_repeats = width - max_new_seeds
    first_positions = positions[: max(len(positions) - min_repeats + 1, 0)]
    last_positions = positions[min_repeats - 1 :]
    is_dense = last_positions - first_positions < width
    min_starts = np.maximum(
        last_positions[is_dense] - width + 1,
        first_positions[is_dense] >> POSITION_BITS << POSITION_BITS,
    )
    starts = _union_ranges(min_starts, first_positions[is_dense] + 1)
    covered_positions = _union_ranges(starts, starts + width)
    match_idx = np.minimum(
        np.searchsorted(positions, covered_positions), len(positions) - 1
    )
    seeds = np.where(
        positions[match_idx] == covered_positions, sources[match_idx], covered_positions
    )
    start_idx = np.searchsorted(covered_positions, starts)
    hashes = hash_windows(seeds.view(np.uint64), width)[start_idx].view(np.int64)

    # A window containing a seed that first occurs in its own section can only be a source, so one occurrence is enough.
    cumulative_new_seeds = np.concatenate(
        [[0], np.cumsum(seeds >> POSITION_BITS == covered_positions >> POSITION_BITS)]
    )
    keep_mask = (
        cumulative_new_seeds[start_idx + width] == cumulative_new_seeds[start_idx]
    )
    order = np.argsort(hashes, kind="stable")
    keep_mask[order[find_run_offsets(hashes[order])[:-1]]] = True
    return starts[keep_mask], hashes[keep_mask]


def _union_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the distinct integers covered by the ranges. Both `starts` and `ends` must be in ascending order."""
    starts = np.concatenate([starts[:1], np.maximum(starts[1:], ends[:-1])])
    return concat_ranges(starts, ends - starts)
