"""Repair the structure of chat transcripts with minimum-cost edits; `turn_edits` defines the valid edits.

Each conversation is split into chunks with a bounded number of turns, and Hirschberg's algorithm solves
each chunk given its boundary states. Most conversations fit in one chunk. For longer ones, each chunk is
first composed into a single step, and the same algorithm finds the boundary states, recursing as deep as
needed. This handles skew: even a conversation with a third of all rows is spread across many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    inline,
    left,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftledger.llm.arrays import integer_divide
from shiftledger.llm.frames import store, stores_result
from shiftledger.llm.tasks import ship_library, sliced_udf
from shiftledger.llm.turn_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    KEEP,
    OPENING,
    TRUNCATED,
    EditCosts,
    Step,
    get_closing_edits,
    find_min_cost_path,
    compose_steps,
    turn_edits,
    turn_step,
)
from shiftledger.scaling.joins import lookup_join, semi_join
from shiftledger.scaling.ordered import (
    ScanFn,
    apply_by_group_size,
    ordered_scan,
    position,
    lag_value,
)

CHUNK_STEPS = 1024

_CONVERSATION_KEY = ["conv_id"]
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_WHITESPACE_CLASS = r"\x20\x09-\x0D"
_STEP_TYPE = "array<array<array<bigint>>>"
# Ties on turn number and role are broken by a text prefix of this length, then by the text's digest.
_TIEBREAK_CHARS = 64
# Each turn has up to two insertions before it, its own edit, and up to two insertions after it.
_EDITS_PER_TURN = 5
_REPORT_BATCH_SIZE = 4096


@stores_result
def plan_repairs(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return the minimum-cost edits for `(conv_id, turn, role, text)` rows, breaking ties by edit code order.

    The result has one row per edit, ordered by `edit_no` within each conversation, with the `edit` code
    (`K`eep, `R`erole, `D`elete or `I`nsert), its `cost`, and the `new_role` (null for deletions). It also has
    the source row's `turn`, `role`, `text` and first `fault`, and whether the role transition from the
    previous row is `illegal`. Insertions have empty text. A row is `blank` if it is empty or all whitespace, a
    `duplicate` if an earlier row has the same role and text, and `truncated` unless it ends with `.`, `!` or
    `?`. Blank and duplicate rows are always deleted. Roles are identified by their first letter.

    Rows are ordered by `turn` (nulls first), role, the first 64 characters of the text, and then the digest
    of the full text. Null text is blank, a null role is never valid, and rows with a null `conv_id` form one
    conversation. Repeated rows count as duplicates. Texts and conversations can be of any length, extra
    columns are ignored, and empty input produces no edits.
    """
    spark = turns.sparkSession
    validated = store(
        apply_by_group_size(
            turns.select("conv_id", "turn", "role", "text"),
            _CONVERSATION_KEY,
            _validate_turns,
        )
    )
    kinds = "members.initial", "members.fault"
    composed_step = sliced_udf(spark, partial(_compose_turn_chunks, costs), _STEP_TYPE)(
        *kinds
    )
    chunks = _with_boundary_states(
        _chunk_rows(validated.select("conv_id", "index", "initial", "fault")),
        composed_step,
        costs,
    )

    return_type = "array<struct<index: bigint, edit_no: bigint, edit: string, cost: bigint, new_role: string>>"
    chunk_edits = sliced_udf(spark, partial(_plan_turn_edits, costs), return_type)(
        "members.index", *kinds, "start", "end"
    )
    # Force a sort-merge join: Spark would estimate the edits' size from the 100x smaller chunk files and broadcast them.
    edits = lookup_join(
        chunks.select("conv_id", inline(chunk_edits)).hint("merge"),
        validated,
        ["conv_id", "index"],
        "inner",
    )
    is_original = col("edit") != INSERT
    return edits.select(
        "conv_id",
        "edit_no",
        "edit",
        "cost",
        when(col("edit") == KEEP, col("role"))
        .otherwise(col("new_role"))
        .alias("new_role"),
        *(
            when(is_original, col(name)).alias(name)
            for name in ("turn", "role", "fault")
        ),
        when(is_original, col("text")).otherwise("").alias("text"),
        (is_original & col("illegal")).alias("illegal"),
    )


def apply_turn_edits(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations as `(conv_id, turn, role, text)`, with turns renumbered from 0."""
    numbered = ordered_scan(
        edits.where(col("edit") != DELETE),
        _CONVERSATION_KEY,
        ["edit_no"],
        number=position(),
    )
    return numbered.selectExpr(
        "conv_id", "number - 1 AS turn", "new_role AS role", "text"
    )


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Summarize the faults and edits of each conversation.

    `gaps` counts the missing turn numbers between the lowest and highest turn. It is followed by the row
    count per fault, the `illegal` transition count, and the total `cost`. `audit` lists the edit codes in
    order, and `repaired_sha256` is the digest of the repaired turns as `role:text` lines. The digest must
    be computed sequentially, so each conversation is streamed through a single task.
    """
    gaps = coalesce(
        F.max("turn") - F.min("turn") + 1 - count_distinct("turn"), lit(0)
    ).cast("bigint")
    fault_counts = (count_if(col("fault") == fault).alias(fault) for fault in FAULTS)
    counts = edits.groupBy("conv_id").agg(
        gaps.alias("gaps"),
        *fault_counts,
        count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )
    ship_library(edits.sparkSession)
    lines = edits.select(
        "conv_id",
        "edit_no",
        "edit",
        concat("new_role", lit(":"), "text").cast("binary"),
    )
    sorted_lines = (
        lines.repartition("conv_id")
        .sortWithinPartitions("conv_id", "edit_no")
        .drop("edit_no")
    )
    audit_schema = (
        StructType([edits.schema["conv_id"]])
        .add("audit", "string")
        .add("repaired_sha256", "string")
    )
    audit_trails = sorted_lines.mapInArrow(
        partial(_build_audit_batches, to_arrow_schema(audit_schema)), audit_schema
    )
    return lookup_join(counts, audit_trails, _CONVERSATION_KEY, "inner")


def _validate_turns(turns: DataFrame, scan: ScanFn) -> DataFrame:
    """Add each row's `index` within its conversation, role `initial`, `fault` and `illegal` transition flag."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    annotated = turns.withColumns(
        {"initial": left(role, lit(1)), "digest": sha2(text, 256)}
    )
    sort_keys = ["turn", "role", left(text, lit(_TIEBREAK_CHARS)), "digest"]
    numbered = scan(
        annotated,
        _CONVERSATION_KEY,
        sort_keys,
        number=position(),
        initial_before=lag_value(col("initial")),
    )
    with_copy_number = scan(
        numbered, [*_CONVERSATION_KEY, "role", "digest"], ["number"], copy=position()
    )
    fault = (
        when(~text.rlike(f"[^{_WHITESPACE_CLASS}]"), BLANK)
        .when(col("copy") > 1, DUPLICATE)
        .when(~text.rlike(rf"[.!?][{_WHITESPACE_CLASS}]*+\z"), TRUNCATED)
    )
    is_illegal = coalesce(
        ~concat("initial_before", "initial").isin(*_VALID_ROLE_TRANSITIONS), lit(False)
    )
    new_columns = (
        (col("number") - 1).alias("index"),
        "initial",
        fault.alias("fault"),
        is_illegal.alias("illegal"),
    )
    return with_copy_number.select(*turns.columns, *new_columns)


def _chunk_rows(rows: DataFrame) -> DataFrame:
    """Group rows into bounded-size chunks sorted by `index`, materialized as `(conv_id, chunk, members)`."""
    members = sort_array(
        collect_list(struct("index", *rows.drop("conv_id", "index").columns))
    )
    chunk = integer_divide(col("index"), CHUNK_STEPS).alias("chunk")
    return store(rows.groupBy("conv_id", chunk).agg(members.alias("members")))


def _with_boundary_states(
    chunks: DataFrame, composed_step: Column, costs: EditCosts
) -> DataFrame:
    """Add each chunk's `start` and `end` states, given its composed step. The last chunk's `end` is null."""
    multi_chunk_convs = chunks.where("chunk = 1")
    if multi_chunk_convs.isEmpty():
        return chunks.withColumns({"start": lit(OPENING), "end": lit(None).cast("int")})
    spark = chunks.sparkSession
    steps = semi_join(chunks, multi_chunk_convs, _CONVERSATION_KEY).hint("rebalance")
    steps = steps.select(
        "conv_id", col("chunk").alias("index"), composed_step.alias("step")
    )
    parents = _with_boundary_states(
        _chunk_rows(steps),
        sliced_udf(spark, _compose_step_chunks, _STEP_TYPE)("members.step"),
        costs,
    )
    paths_udf = sliced_udf(
        spark,
        partial(_find_state_paths, costs),
        "array<struct<chunk: bigint, start: int, end: int>>",
    )
    boundaries = parents.select(
        "conv_id", inline(paths_udf("members.index", "members.step", "start", "end"))
    )
    return (
        lookup_join(chunks, store(boundaries), ["conv_id", "chunk"])
        .fillna({"start": OPENING})
        .hint("rebalance")
    )


def _rows(*columns: pa.Array) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in columns), strict=True)


def _build_turn_steps(
    initials: list[str], faults: list[str | None], costs: EditCosts
) -> list[Step]:
    return [
        turn_step(initial, fault, costs)
        for initial, fault in zip(initials, faults, strict=True)
    ]


def _compose_turn_chunks(costs: EditCosts, *kinds: pa.Array) -> list[Step]:
    return [
        compose_steps(_build_turn_steps(initials, faults, costs))
        for initials, faults in _rows(*kinds)
    ]


def _compose_step_chunks(steps: pa.Array) -> list[Step]:
    return [compose_steps(chunk_steps) for chunk_steps in steps.to_pylist()]


def _find_state_paths(costs: EditCosts, *columns: pa.Array) -> list[list[tuple]]:
    paths = []
    for chunk_ids, steps, start, end in _rows(*columns):
        states = find_min_cost_path(steps, start, end, costs)[:-1]
        paths.append(list(zip(chunk_ids, states, [*states[1:], end], strict=True)))
    return paths


def _plan_turn_edits(costs: EditCosts, *columns: pa.Array) -> list[list[tuple]]:
    plans = []
    for indices, initials, faults, start, end in _rows(*columns):
        states = find_min_cost_path(
            _build_turn_steps(initials, faults, costs), start, end, costs
        )
        turns = zip(pairwise(states), initials, faults, strict=True)
        edits_by_turn = [
            turn_edits(state, initial, fault, costs)[next_state]
            for (state, next_state), initial, fault in turns
        ]
        if end is None:
            edits_by_turn[-1] = edits_by_turn[-1] + get_closing_edits(states[-1], costs)
        numbered = (
            (index, enumerate(edits, _EDITS_PER_TURN * index))
            for index, edits in zip(indices, edits_by_turn, strict=True)
        )
        plans.append(
            [
                (index, edit_no, *edit)
                for index, edits in numbered
                for edit_no, edit in edits
            ]
        )
    return plans


def _build_audit_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edits = (edit for batch in batches for edit in _rows(*batch.columns))
    audit_trails = (
        (conv_id, *_build_audit_trail(conv_edits))
        for conv_id, conv_edits in groupby(edits, itemgetter(0))
    )
    while batch_rows := list(islice(audit_trails, _REPORT_BATCH_SIZE)):
        yield pa.record_batch(list(zip(*batch_rows, strict=True)), schema)


def _build_audit_trail(edits: Iterator[tuple]) -> tuple[str, str]:
    """Return one conversation's audit string and digest. Deleted turns are excluded from the digest."""
    audit = bytearray()
    digest = hashlib.sha256()
    separator = b""
    for _, edit, line in edits:
        audit.append(ord(edit))
        if line is not None:
            digest.update(separator + line)
            separator = b"\n"
    return audit.decode(), digest.hexdigest()
