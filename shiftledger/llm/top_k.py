"""Exact top-k search by inner product over sparse integer vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of a query block
and a candidate block (a tile) is scored in a task. The task builds posting lists from the candidates,
accumulates weighted postings into dense score arrays term by term, and selects each query's top k with
`np.partition`. A window function then merges the per-tile results. Nothing is broadcast.

A sparse vector is a row `(vec_id, terms, weights)` with two equal-length integer arrays and unique terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shiftledger.llm.tasks import ship_library

# Number of query-candidate pairs scored per batch, sized to keep the arrays in the CPU cache.
SCORE_CELLS = 1 << 16
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Convert `(vec_id, embedding)` rows to sparse vectors with weights `floor(scale * x)`, omitting zeros.

    Embeddings that are null or contain a null or non-finite component are dropped. Embeddings may
    differ in length; missing components are zero. Weights are clamped to the int64 range.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    weights = transform("embedding", lambda x: floor(x.cast("double") * scale))
    dense_df = embeddings.filter(is_finite).select("vec_id", weights.alias("weights"))
    terms = array_compact(transform("weights", lambda weight, i: when(weight != 0, i)))
    return dense_df.select(
        "vec_id",
        terms.alias("terms"),
        F.filter("weights", lambda w: w != 0).alias("weights"),
    )


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, block_terms: int = 1 << 20
) -> DataFrame:
    """Return up to `k` candidates per query, ranked by inner product, as `(query_id, rank, vec_id, score)`.

    A query never matches its own id. Ties go to the smaller id, and candidates with no shared terms score
    zero. Rows with nulls are dropped. Queries are deduplicated, but a duplicate candidate can appear more
    than once. Scores are exact but clamped to the int64 range. A block holds about `block_terms` terms,
    or one longer vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    ship_library(spark)
    queries = _select_valid_vectors(queries)
    candidates = _select_valid_vectors(candidates)
    queries = (
        queries.groupBy("vec_id")
        .agg(F.min(struct("terms", "weights")).alias("v"))
        .select("vec_id", "v.*")
    )
    num_query_blocks = _count_blocks(queries, block_terms)
    num_candidate_blocks = max(
        _count_blocks(candidates, block_terms),
        spark.sparkContext.defaultParallelism // num_query_blocks,
    )

    def group_by_tile(
        vectors: DataFrame, query_block: Column, candidate_block: Column
    ) -> GroupedData:
        tiled_df = vectors.select(
            "*",
            query_block.alias("query_block"),
            candidate_block.alias("candidate_block"),
        )
        partitioned_df = tiled_df.repartition(
            num_query_blocks * num_candidate_blocks, "query_block", "candidate_block"
        )
        return partitioned_df.groupBy("query_block", "candidate_block")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_tile(query_table, candidate_table, k), _HITS_SCHEMA
        )

    query_tiles = group_by_tile(
        queries,
        _assign_block(num_query_blocks),
        _explode_block_ids(num_candidate_blocks),
    )
    candidate_tiles = group_by_tile(
        _cap_duplicate_candidates(candidates, k),
        _explode_block_ids(num_query_blocks),
        _assign_block(num_candidate_blocks),
    )
    hits = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    column_types = {
        "vec_id": "bigint",
        "terms": "array<bigint>",
        "weights": "array<bigint>",
    }
    return df.select(
        *(
            col(name).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        )
    ).dropna()


def _cap_duplicate_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep at most `k` copies of each row so they fit in a block. Copies always tie, so the hits are unchanged."""
    copies = explode(sequence(lit(1), least("count", lit(k))))
    return (
        candidates.groupBy(*candidates.columns)
        .count()
        .withColumn("count", copies)
        .drop("count")
    )


def _count_blocks(vectors: DataFrame, block_terms: int) -> int:
    return (vectors.agg(F.sum(size("weights") + 1)).first()[0] or 0) // block_terms + 1


def _assign_block(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id", "terms", "weights"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    if not (len(queries) and len(candidates)):
        return
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    dtype = _choose_score_dtype(queries, candidates)
    postings = {
        term: _densify_long_postings(rows, weights, len(candidate_ids))
        for term, rows, weights in _iter_postings(candidates, dtype)
    }
    batch_size = max(SCORE_CELLS // len(candidate_ids), 8)
    for offset in range(0, len(queries), batch_size):
        batch = queries.slice(offset, batch_size)
        scores = np.zeros((len(batch), len(candidate_ids)), dtype)
        for term, query_rows, query_weights in _iter_postings(batch, dtype):
            if term in postings:
                rows, weights = postings[term]
                scores[
                    query_rows if rows is None else np.ix_(query_rows, rows)
                ] += np.multiply.outer(query_weights, weights)
        yield _select_top_k(batch["vec_id"].to_numpy(), candidate_ids, scores, k)


def _iter_postings(
    vectors: pa.Table, dtype: type
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each term with the indices of the rows that contain it and their weights."""
    terms = pc.list_flatten(vectors["terms"]).to_numpy()
    order = np.argsort(terms, kind="stable")
    rows = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["terms"]).to_numpy()
    )[order]
    weights = pc.list_flatten(vectors["weights"]).to_numpy()[order].astype(dtype)
    unique_terms, starts = np.unique(terms[order], return_index=True)
    for term, start, end in zip(
        unique_terms.tolist(), starts, [*starts[1:], len(order)]
    ):
        yield term, rows[start:end], weights[start:end]


def _densify_long_postings(
    rows: np.ndarray, weights: np.ndarray, num_candidates: int
) -> tuple[np.ndarray | None, np.ndarray]:
    """Convert a long posting list to a dense array with one weight per candidate; leave short lists unchanged."""
    if 4 * len(rows) < num_candidates:
        return rows, weights
    dense_weights = np.zeros(num_candidates, weights.dtype)
    dense_weights[rows] = weights
    return None, dense_weights


def _choose_score_dtype(queries: pa.Table, candidates: pa.Table) -> type:
    """Return the narrowest dtype in which no weight or score can overflow."""
    bound = pc.max(pc.list_value_length(queries["weights"])).as_py() or 1
    for vectors in (queries, candidates):
        min_max = pc.min_max(pc.list_flatten(vectors["weights"])).as_py()
        bound *= max(abs(weight or 1) for weight in min_max.values())
    return next(
        (dtype for dtype in (np.int32, np.int64) if bound <= np.iinfo(dtype).max),
        object,
    )


def _select_top_k(
    query_ids: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Select the top `k` columns in each row of scores. Columns are sorted by id, so ties go to the smaller id."""
    if scores.dtype == object:
        scores = np.clip(scores, -_INT64_INFO.max, _INT64_INFO.max)
    is_not_self = query_ids[:, None] != candidate_ids
    scores = np.where(is_not_self, scores.astype(np.int64), _INT64_INFO.min)
    kth_index = max(len(candidate_ids) - k, 0)
    threshold = np.partition(scores, kth_index, axis=1)[:, [kth_index]]
    is_above = scores > threshold
    is_tied = scores == threshold
    is_top_k = is_above | (
        is_tied
        & (np.cumsum(is_tied, axis=1) <= k - is_above.sum(axis=1, keepdims=True))
    )
    row, column = np.nonzero(is_top_k & is_not_self)
    return pa.record_batch(
        [query_ids[row], candidate_ids[column], scores[row, column]], _HITS_SCHEMA
    )
