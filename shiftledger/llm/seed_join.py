"""Join every seed (word n-gram) in the corpus to its first occurrence.

There is one seed per word, so seeds are packed for the shuffle: eight bytes each, in one row per block
of sections and hash bucket. Each block emits only its own first occurrence of a seed, which limits skew:
even the most frequent seed adds at most one record per block to its bucket. Matches are computed per
bucket, then regrouped by block and merged into runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from shiftledger.llm.frames import get_shuffle_partitions, store, stores_result
from shiftledger.llm.runs import RUNS_TYPE, Runs
from shiftledger.llm.sections import BLOCK_WORDS, POSITION_BITS, WORD_DTYPE
from shiftledger.llm.tasks import grouped_map, sliced_map
from shiftledger.llm.words import (
    to_binary_array,
    counts_to_offsets,
    sum_by_group,
    concat_ranges,
    find_run_offsets,
    from_binary_array,
    hash_windows,
)

BUCKET_SEEDS = 1 << 20
# Buckets are joined in multiple passes so that only a fraction of the seeds is on disk at any time.
NUM_PASSES = 2

# A record packs 32 bits of a seed's hash with the low 32 bits of its position. The position's high bits are the block ID.
_HALF_BITS = 32
_LOW_MASK = (1 << _HALF_BITS) - 1
_MATCH_DTYPE = np.dtype([("offset", "<u4"), ("source", "<i8")])


@stores_result
def repeated_runs(sections: DataFrame, seed_words: int) -> DataFrame:
    """Return `(section, runs)` covering all repeated seeds, each with its first occurrence as the source.

    About one seed in ten thousand matches through a hash collision, which acts like a seed shared by chance.
    """
    num_seeds = sections.agg(F.sum("n_words")).first()[0] or 0
    buckets = NUM_PASSES * max(
        num_seeds // (NUM_PASSES * BUCKET_SEEDS) + 1,
        2 * get_shuffle_partitions(sections),
    )

    def find_matches(wave: int) -> DataFrame:
        partition_func = partial(_partition_seeds, seed_words, buckets, wave)
        schema = "bucket bigint, block bigint, records binary, matches binary"
        bucketed_df = sliced_map(
            sections.select("section", "words"),
            partition_func,
            schema,
            BLOCK_WORDS * WORD_DTYPE.itemsize,
        )
        bucket_matches_df = grouped_map(
            bucketed_df, "bucket", _match_bucket_seeds, "block bigint, matches binary"
        )
        return store(bucket_matches_df.filter(length("matches") > 0))

    matches_df = reduce(DataFrame.union, map(find_matches, range(NUM_PASSES)))
    return grouped_map(
        matches_df, "block", _merge_matches, f"section bigint, runs {RUNS_TYPE}"
    )


def _block_of(section: np.ndarray) -> np.ndarray:
    return section >> (_HALF_BITS - POSITION_BITS)


def _partition_seeds(
    seed_words: int, buckets: int, wave: int, rows: pa.RecordBatch
) -> list[pa.Array]:
    blocks = (
        rows[start:end]
        for start, end in pairwise(
            find_run_offsets(_block_of(rows["section"].to_numpy()))
        )
    )
    parts = [
        part
        for block in blocks
        for part in _partition_block_seeds(seed_words, buckets, wave, block)
    ]
    return [pa.concat_arrays(column) for column in zip(*parts, strict=True)]


def _partition_block_seeds(
    seed_words: int, buckets: int, wave: int, block: pa.RecordBatch
) -> Iterator[list[pa.Array]]:
    """Yield one row of deduplicated records per bucket in pass `wave`, then one row of intra-block matches."""
    sections, (words, word_offsets) = block["section"].to_numpy(), from_binary_array(
        block["words"], WORD_DTYPE
    )
    seed_counts = np.maximum(np.diff(word_offsets) - seed_words + 1, 0)
    hashes = hash_windows(words, seed_words)[
        concat_ranges(word_offsets[:-1], seed_counts)
    ]
    bucket_ids = (((hashes >> _HALF_BITS) * np.uint64(buckets)) >> _HALF_BITS).astype(
        np.min_scalar_type(buckets)
    )
    order = np.flatnonzero(bucket_ids % NUM_PASSES == wave)
    order = order[np.argsort(bucket_ids[order], kind="stable")]
    offsets = concat_ranges((sections << POSITION_BITS) & _LOW_MASK, seed_counts)[order]
    bucket_ids = bucket_ids[order]
    records = (hashes[order] << _HALF_BITS).view(np.int64) | offsets
    for start, end in pairwise(find_run_offsets(bucket_ids)):
        records[start:end].sort()

    seed_offsets = find_run_offsets(bucket_ids, records >> _HALF_BITS)
    first_records = np.repeat(records[seed_offsets[:-1]], np.diff(seed_offsets))
    is_duplicate = records != first_records
    block_id = _block_of(sections[:1])
    matches = _pack_matches(
        records[is_duplicate],
        (block_id << _HALF_BITS) | (first_records[is_duplicate] & _LOW_MASK),
    )

    bucket_ids = bucket_ids[seed_offsets[:-1]].astype(np.int64)
    records = records[seed_offsets[:-1]]
    bucket_offsets = find_run_offsets(bucket_ids)
    block_ids = pa.repeat(block_id[0], len(bucket_offsets) - 1)
    empty_matches = to_binary_array(matches, np.zeros_like(bucket_offsets))
    yield [
        pa.array(bucket_ids[bucket_offsets[:-1]]),
        block_ids,
        to_binary_array(records, bucket_offsets),
        empty_matches,
    ]
    empty_records = to_binary_array(records, counts_to_offsets([0]))
    yield [
        pa.array(-1 - block_id),
        pa.array(block_id),
        empty_records,
        to_binary_array(matches, counts_to_offsets([len(matches)])),
    ]


def _match_bucket_seeds(rows: pa.RecordBatch) -> list[pa.Array]:
    """Return each block's matches against earlier blocks. Negative buckets pass intra-block matches through."""
    if rows["bucket"][0].as_py() < 0:
        return [rows["block"], rows["matches"]]
    records, block_offsets = from_binary_array(rows["records"], np.dtype(np.int64))
    positions = np.repeat(
        rows["block"].to_numpy() << _HALF_BITS, np.diff(block_offsets)
    ) | (records & _LOW_MASK)
    # Replace each record's offset with its index so that a plain sort doubles as an argsort.
    sort_keys = np.sort((records & ~_LOW_MASK) | np.arange(len(records)))
    order = sort_keys & _LOW_MASK
    seed_offsets = find_run_offsets(sort_keys >> _HALF_BITS)
    sources = np.empty_like(positions)
    sources[order] = np.repeat(
        np.minimum.reduceat(positions[order], seed_offsets[:-1]), np.diff(seed_offsets)
    )
    is_duplicate = sources != positions
    matches = _pack_matches(positions[is_duplicate], sources[is_duplicate])
    return [
        rows["block"],
        to_binary_array(
            matches, counts_to_offsets(sum_by_group(is_duplicate, block_offsets))
        ),
    ]


def _merge_matches(rows: pa.RecordBatch) -> list[pa.Array]:
    matches, _ = from_binary_array(rows["matches"], _MATCH_DTYPE)
    order = np.argsort(matches["offset"])
    positions = (rows["block"].to_numpy()[0] << _HALF_BITS) | matches["offset"][order]
    sources = matches["source"][order]
    # A source within this block may itself be a duplicate of a seed in an earlier block.
    source_idx = np.minimum(np.searchsorted(positions, sources), len(positions) - 1)
    return Runs.of_matches(
        positions,
        np.where(positions[source_idx] == sources, sources[source_idx], sources),
    ).by_section()


def _pack_matches(positions: np.ndarray, sources: np.ndarray) -> np.ndarray:
    matches = np.empty(len(positions), _MATCH_DTYPE)
    matches["offset"], matches["source"] = positions & _LOW_MASK, sources
    return matches
