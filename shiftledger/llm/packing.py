"""Bin-pack tokenized documents into training sequences, splitting only those that exceed the capacity.

The corpus is packed globally, so no space is wasted at partition boundaries. Only the histogram of
piece lengths is collected to the driver; `packing_plan` turns it into placement ranges, and each
piece is joined to its placement by its rank among the pieces of the same length.

Token ids are stored as binary, in little-endian unsigned 32-bit integers. Read them with `numpy.frombuffer(ids, "<u4")`.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    inline_outer,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
)

from shiftledger.llm.arrays import integer_divide
from shiftledger.llm.byte_pairs import load_encoder
from shiftledger.llm.frames import compute_partition_offsets, store
from shiftledger.llm.packing_plan import Placement, plan_packing
from shiftledger.llm.pretokens import SLICE_BYTES
from shiftledger.llm.tasks import sliced_udf
from shiftledger.llm.tickets import with_random_keys
from shiftledger.llm.words import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    concat_ranges,
)

# Pieces of each length are ranked in salted buckets, sized to at most this many tokens and this fraction of all tokens.
LANE_TOKENS = 1 << 23
LANE_SHARE = 1 / 4096


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and return its pieces: `(doc_id, piece, start, length, ids)`.

    A document of more than `capacity` tokens is split into full pieces, except for the first, which holds
    the remainder. A null or empty text yields one piece containing `end_id`. Every row is processed, regardless of id.
    Other columns are ignored, and empty input gives empty output.
    """
    chunk_batch = partial(
        _tokenize_and_chunk_batch,
        Path(tokenizer_path).read_text("utf-8"),
        capacity,
        end_id,
    )
    return_type = (
        "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    )
    pieces = sliced_udf(docs.sparkSession, chunk_batch, return_type, SLICE_BYTES)(
        "text"
    )
    return docs.select("doc_id", inline_outer(pieces))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add the `sequence_id` and `offset` of each piece `(doc_id, piece, length, ...)`.

    Sequences are numbered from 0, filled from offset 0 without gaps, and hold at most `capacity`
    tokens. Duplicate rows are placed separately. A piece with a null length or no tokens is dropped;
    one that exceeds the capacity raises `ValueError`. The result does not depend on the partitioning,
    except that pieces with equal `doc_id`, `piece` and `length` may swap positions.
    """
    pieces = store(pieces).filter(col("length") > 0)
    counts = dict(pieces.groupBy(least("length", lit(capacity + 1))).count().collect())
    placements = np.array(plan_packing(counts, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(placements.T), Placement._fields)
    )

    ranked = _rank_within_length(pieces, counts)
    placed = ranked.join(broadcast(plan), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    relative_rank = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    row = col("row").withField(
        "sequence_id",
        col("first_sequence") + integer_divide(relative_rank, per_sequence),
    )
    row = row.withField(
        "offset", col("first_offset") + relative_rank % per_sequence * col("length")
    )
    return placed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: `(sequence_id, length, doc_ids, offsets, ids)`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("members")
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
        aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _rank_within_length(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Return `(row, length, rank)`, ranked from 0 within each length. Salting spreads a common length across tasks."""
    lengths, piece_counts = np.array(list(counts.items()), np.int64).reshape(-1, 2).T
    token_counts = lengths * piece_counts
    bucket_counts = np.ceil(
        token_counts / min(LANE_TOKENS, LANE_SHARE * token_counts.sum())
    ).astype(np.int64)
    buckets_by_length = pieces.sparkSession.createDataFrame(
        pa.table({"length": lengths, "lanes": bucket_counts})
    )
    rows = with_random_keys(pieces, ["doc_id", "piece"], "length").withColumn(
        "length", col("row.length")
    )
    rows = rows.join(broadcast(buckets_by_length), "length").withColumn(
        "lane", pmod("ticket", "lanes")
    )

    bucket_offsets = compute_partition_offsets(
        rows, "lane", bucket_counts.max(initial=0), "length"
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("ticket")) - 1
    )
    with_offsets = rows.join(bucket_offsets.hint("shuffle_hash"), ["length", "lane"])
    return with_offsets.select(
        "row", "length", (col("start") + rank_in_bucket).alias("rank")
    )


def _tokenize_and_chunk_batch(
    definition: str, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    encoded = load_encoder(definition).encode(texts)
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    counts = -(-doc_lengths // capacity)
    piece = concat_ranges(np.zeros_like(counts), counts)
    end = np.repeat(doc_lengths - (counts - 1) * capacity, counts) + piece * capacity
    length = np.minimum(end, capacity)
    id_bytes = to_binary_array(ids, counts_to_offsets(length))
    return to_list_array(
        to_struct_array(piece=piece, start=end - length, length=length, ids=id_bytes),
        counts_to_offsets(counts),
    )
