"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from contextvars import copy_context
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    length,
    lower,
    octet_length,
    translate,
    when,
    xxhash64,
)

from shiftledger.llm.arrays import integer_divide
from shiftledger.scaling import joins
from shiftledger.scaling.scratch import materialize, scratch_scope

# Ids may not be unique, so documents are keyed by id and text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared scratch directory with shuffle file cleanup enabled.

    Without cleanup, shuffle files remain until garbage collection and accumulate on disk over a job.
    If the session already sets the cleanup option, its value is respected.
    """
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(rows)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope(docs.sparkSession):
            return caller_context.run(store, operator(docs, *args, **kwargs))

    return wrapper


def text_hash() -> Column:
    """Hash the `text` column to distinguish documents that share an id."""
    return xxhash64("text").alias("text_hash")


def fold_case(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and `text`."""
    return docs.select("doc_id", text_hash(), "text")


def prefilter_texts(docs: DataFrame, target_docs: DataFrame) -> DataFrame:
    """Return `(doc_id, text)` for a superset of the documents in `target_docs`, ahead of a join with it.

    If there are few enough distinct ids, they are broadcast to filter out all other texts during the scan.
    Otherwise, filtering is left to the downstream join.
    """
    texts = docs.select("doc_id", "text")
    ids = target_docs.select("doc_id").distinct()
    return (
        texts.join(broadcast(ids), "doc_id", "left_semi")
        if ids.count() <= joins.MAX_BROADCAST_ROWS
        else texts
    )


def deduplicate_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate on `(doc_id, text)`, keeping all rows with a null id.

    `ids` must hold the `doc_id` of every row. Texts are compared only for ids that appear in it more than once.
    """
    duplicate_ids = (
        ids.dropna().groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = joins.with_join_hint(duplicate_ids)
    deduplicated = docs.join(duplicate_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        docs.limit(0)
        .unionByName(docs.join(duplicate_ids, "doc_id", "left_anti"))
        .unionByName(deduplicated)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_offsets(
    rows: DataFrame, partition_col: str, num_partitions: int, *keys: str
) -> DataFrame:
    """Return `(*keys, partition_col, start)`, where `start` counts rows with the same keys in earlier partitions.

    Uses a two-level prefix sum, within blocks of partitions and then across blocks, so that each window
    holds at most about `sqrt(num_partitions)` rows.
    """
    sizes = (
        rows.groupBy(*keys, partition_col)
        .count()
        .withColumn(
            "block", integer_divide(col(partition_col), math.isqrt(num_partitions) + 1)
        )
    )
    block_sizes = sizes.groupBy(*keys, "block").agg(F.sum("count").alias("rows"))
    block_offset = F.sum("rows").over(Window.partitionBy(*keys).orderBy("block")) - col(
        "rows"
    )
    offset_in_block = F.sum("count").over(
        Window.partitionBy(*keys, "block").orderBy(partition_col)
    ) - col("count")
    with_offsets = sizes.join(
        block_sizes.select(*keys, "block", block_offset.alias("before")),
        [*keys, "block"],
    )
    return with_offsets.select(
        *keys, partition_col, (col("before") + offset_in_block).alias("start")
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Append underscores to `base_name` until it does not collide with an existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    temp_name = unique_column_name(rows, "record")
    # Wrap the struct in a generator so Spark evaluates it once, not again for every filter on its fields.
    with_struct = rows.withColumn(temp_name, explode(array(struct_col)))
    return with_struct.withColumns(
        {
            field: col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)
