"""Seeded global shuffle of a corpus into equal-sized shards, using only Spark expressions.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second loads each
bucket, applies a Fisher-Yates shuffle and writes it. Concatenated, the buckets form a uniformly random
permutation of all rows, and each shard is a contiguous range of it. Given unique IDs, the texts
therefore cross the network only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shiftledger.llm.arrays import fold_doubling_strides, let, integer_divide
from shiftledger.llm.frames import compute_partition_offsets
from shiftledger.llm.tickets import with_random_keys

# Estimated memory overhead per row in a loaded bucket, excluding its text.
ROW_BYTES = 256
BUCKETS_PER_TASK = 4


def shuffle_into_shards(
    docs_df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard row counts differ by at most one. Buckets hold about `bucket_bytes` and are keyed on `doc_id`,
    so duplicate texts are distributed like any other rows, as are any number of rows with null or
    duplicate IDs. Null text is treated as empty. The result depends on the rows and the arguments, not
    on the partitioning, except that rows with equal IDs and texts may swap positions. Long texts are never
    split, existing `shard` and `slot` columns are overwritten, and empty input yields empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_rows, text_bytes = docs_df.agg(count("*"), F.sum(octet_length("text"))).first()
    num_buckets = max(
        num_shards, ((text_bytes or 0) + num_rows * ROW_BYTES) // bucket_bytes + 1
    )
    bucket = pmod("ticket", lit(num_buckets))
    bucketed_df = with_random_keys(docs_df, ["doc_id"], "text", seed).select(
        bucket.alias("bucket"), "row"
    )

    # Give each task adjacent buckets so it writes only one or two files. Bucket start offsets are shuffled with the rows.
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(num_buckets / BUCKETS_PER_TASK), min(num_buckets, 2 * parallelism)
    )
    with_offsets_df = bucketed_df.unionByName(
        compute_partition_offsets(bucketed_df, "bucket", num_buckets),
        allowMissingColumns=True,
    )
    with_task_df = with_offsets_df.withColumn(
        "task", integer_divide(col("bucket") * num_tasks, num_buckets).cast("int")
    )
    by_bucket = with_task_df.repartitionById(num_tasks, "task").groupBy(
        "task", "bucket"
    )
    bucket_rows_df = by_bucket.agg(
        collect_list("row").alias("rows"), F.max("start").alias("start")
    )
    permutation = fisher_yates(
        F.size("rows"), lambda step: pmod(xxhash64(lit(seed), "bucket", step), step + 1)
    )
    shuffled_rows = arrays_zip(
        _sort_by_id(col("rows")).alias("row"), permutation.alias("place")
    )

    position = col("start") + col("place")
    shard = integer_divide(position * num_shards, max(num_rows, 1))
    slot = position - integer_divide(shard * num_rows + num_shards - 1, num_shards)
    row = col("row").withField("shard", shard.cast("int")).withField("slot", slot)
    return (
        bucket_rows_df.select("start", inline(shuffled_rows))
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the rows as Parquet partitioned by `shard`, and return a DataFrame that reads them back.

    Each file is sorted by slot. Empty shards have no directory. Fails if `output_dir` already exists.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def fisher_yates(size: Column, draw_index: Callable[[Column], Column]) -> Column:
    """Return the final position of each of `size` items after a Fisher-Yates shuffle.

    Each step, starting from 0, swaps positions `step` and `draw_index(step) <= step`. Swapping in an
    immutable array would take quadratic time, so each item's moves are traced instead. Item `i` moves to
    `draw_index(i)`. When a later step draws its current position, it moves to that step's position.
    Sorting the draws gives each next move, and pointer doubling resolves the final positions.
    """

    def make_event(position: Column, step: Column, is_step_position: bool) -> Column:
        return struct(
            position.cast("int").alias("place"),
            step.alias("step"),
            lit(is_step_position).alias("resting"),
        )

    def with_next_moves(sorted_events: Column) -> Column:
        def add_next_move(event: Column, i: Column) -> Column:
            next_event = get(sorted_events, i + 1)
            return event.withField(
                "onward",
                when(next_event["place"] == event["place"], next_event["step"]),
            )

        return transform(sorted_events, add_next_move)

    def trace_moves(moves: Column) -> Column:
        step_moves = F.filter(moves, lambda m: m["resting"])
        draw_moves = F.filter(moves, lambda m: ~m["resting"])
        next_positions = transform(
            step_moves, lambda m: coalesce(m["onward"], m["place"])
        )

        def build_permutation(final_positions: Column) -> Column:
            def resolve_move(move: Column) -> Column:
                return struct(
                    move["step"],
                    coalesce(get(final_positions, move["onward"]), move["place"]).alias(
                        "end"
                    ),
                )

            return sort_array(transform(draw_moves, resolve_move))["end"]

        return let(
            fold_doubling_strides(
                next_positions,
                lambda pointers, _: transform(pointers, lambda i: pointers[i]),
            ),
            build_permutation,
        )

    # Each swap emits two events: one item moves to the drawn position, and another to the step's own position.
    steps = sequence(lit(0), size - 1)
    events = transform(
        steps,
        lambda step: array(
            make_event(draw_index(step), step, False), make_event(step, step, True)
        ),
    )
    return let(let(sort_array(flatten(events)), with_next_moves), trace_moves)


def _sort_by_id(rows: Column) -> Column:
    """Sort a bucket's rows by `doc_id` and text hash, so that their order does not depend on the input order."""
    sort_keys = transform(
        rows,
        lambda row, i: struct(row["doc_id"], xxhash64(row["text"]), i.alias("index")),
    )
    return transform(sort_array(sort_keys), lambda key: rows[key["index"]])
