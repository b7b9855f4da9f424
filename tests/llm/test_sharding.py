"""Tests that shards are balanced, contain each row exactly once, and follow a Fisher-Yates shuffle."""

import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shiftledger.llm import queries, sharding
from tests.llm.support import (
    make_documents,
    uses_python_worker,
    read_texts,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows


def _assert_balanced_shards(assignments, num_shards):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert all(
        counts[shard] - len(assignments) // num_shards in (0, 1)
        for shard in range(num_shards)
    )


def test_writes_each_document_once_to_balanced_shards(spark, corpus):
    stored = collect_rows(queries.shuffled_shards(spark, corpus))
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in sorted(read_texts(corpus).items())
    ]
    assert [(*row[:4], row[6]) for row in stored] == [
        (n, len(t) + 16, zlib.crc32(t), "rows", None) for n, t in texts
    ]
    _assert_balanced_shards([row[4:6] for row in stored], 40)


def test_fisher_yates_matches_sequential_swaps(spark):
    rng = random.Random(1)
    cases = [
        [rng.randint(0, step) for step in range(size)] for size in [*range(1, 40), 1000]
    ]
    cases += [[0] * 64, list(range(64)), [0, *range(63)], [0, *range(64)]]
    input_df = make_df(spark, "draws array<int>", [(draws,) for draws in cases])
    result_df = input_df.withColumn(
        "places",
        sharding.fisher_yates(F.size("draws"), lambda step: col("draws")[step]),
    )
    for draws, positions in result_df.collect():
        items = list(range(len(draws)))
        for step, swap_index in enumerate(draws):
            items[step], items[swap_index] = items[swap_index], items[step]
        assert [items[position] for position in positions] == sorted(items)


def test_order_is_random_and_depends_only_on_seed(spark):
    docs = make_documents(spark, ["a copy"] * 3000)

    def collect_shuffled(df, seed):
        return collect_rows(
            sharding.shuffle_into_shards(df, 3, seed, bucket_bytes=30_000),
            "shard",
            "slot",
            "doc_id",
        )

    baseline = collect_shuffled(docs, 1)
    assert (
        baseline
        == collect_shuffled(docs.repartition(7), 1)
        != collect_shuffled(docs, 2)
    )
    _assert_balanced_shards([row[:2] for row in baseline], 3)
    # In a random permutation about half of adjacent pairs ascend (std. dev. 16), and each shard samples IDs uniformly.
    assert abs(sum(a[2] < b[2] for a, b in zip(baseline, baseline[1:])) - 1500) < 80
    assert all(
        abs(n - 333) < 60
        for n in Counter(
            (shard, doc_id // 1000) for shard, _, doc_id in baseline
        ).values()
    )


@pytest.mark.parametrize("crowded_id", [7, None])
def test_skewed_key_is_distributed_across_all_shards(spark, crowded_id):
    input_rows = [
        *[(crowded_id, "a copy")] * 1000,
        *((n, "its own") for n in range(100, 2100)),
    ]
    sharded = sharding.shuffle_into_shards(
        make_df(spark, "doc_id bigint, text string", input_rows),
        10,
        bucket_bytes=30_000,
    )
    assignments = collect_rows(sharded, "shard", "slot", "doc_id")
    _assert_balanced_shards([row[:2] for row in assignments], 10)
    hot_key_counts = Counter(
        shard for shard, _, doc_id in assignments if doc_id == crowded_id
    )
    assert hot_key_counts.total() == 1000 and all(
        abs(hot_key_counts[shard] - 100) < 35 for shard in range(10)
    )


def test_text_passes_through_single_shuffle_exchange(spark, capsys):
    sharding.shuffle_into_shards(make_documents(spark, ["a", "b"]), 3).explain(
        "formatted"
    )
    assert (
        len(re.findall(r"Exchange\nInput .*\b(row|buf)#", capsys.readouterr().out)) == 1
    )


def test_writes_edge_case_rows_in_slot_order_without_overwriting(spark, tmp_path):
    input_rows = [(None, "x"), (None, None), (1, "x" * 3_000_000), *[(2, "same")] * 9]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", input_rows),
        "shard",
        "bucket",
        "row",
        "start",
    )
    sharded = sharding.shuffle_into_shards(docs, 5)
    stored = sharding.write_shards(sharded, str(tmp_path / "shards"))
    assert not uses_python_worker(sharded) and set(stored.columns) == {
        *docs.columns,
        "slot",
    }
    assert collect_rows(stored, "doc_id", "text") == collect_rows(
        docs, "doc_id", "text"
    )
    _assert_balanced_shards(collect_rows(stored, "shard", "slot"), 5)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file, columns=["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)
    with pytest.raises(AnalysisException, match="already exists"):
        sharding.write_shards(sharded, str(tmp_path / "shards"))
