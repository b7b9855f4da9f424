"""Skew-tolerant window functions for groups of any size.

A window processes each group in a single task, which a hot key (such as a shared gate pass or a stuck
reader) would overload. `ordered_scan` samples the keys first. Regular groups use a plain window.
Oversized groups are range-partitioned into slices by sort key; each slice is windowed in its own task
and then adjusted using one summary row from each of the other slices. Sampling affects only the
partitioning: results are exact either way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    greatest,
    grouping_id,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from shiftledger.functions.clock import as_column
from shiftledger.scaling.joins import lookup_join
from shiftledger.scaling.scratch import materialize

# When this is unset, a group is oversized if it has more rows than an average shuffle partition.
MAX_GROUP_ROWS_SETTING = "spark.shiftledger.maxGroupRows"
# A single task sorts this many rows quickly, so smaller groups are not sliced by default.
SMALL_GROUP_ROWS = 100_000

# These cap every broadcast in this module. Past the limits, groups are left unsliced or slices get larger.
MAX_SLICED_GROUPS = 50_000
MAX_CUTS = 125_000

_SAMPLES_PER_FULL_GROUP = 64
_SAMPLES_PER_SLICE = 8
_SAMPLE_SEED = 7
# Planning time doubles with each step of the unrolled binary search, so limit the steps between joins.
_BITS_PER_LEVEL = 6

SortOrder = Sequence[Column | str]
# A function with the signature of `ordered_scan`.
ScanFn = Callable[..., DataFrame]
GroupTransform = Callable[[DataFrame, ScanFn], DataFrame]
# Like `apply_by_group_size`, but with group sizes sampled in advance.
GroupSplitter = Callable[[DataFrame, GroupTransform], DataFrame]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the logic for merging its results across slices.

    Attributes:
        value: Input expression evaluated on each row.
        along_rows: Applies the window function, given the value and an ordered window.
        summarise: Aggregates a slice to one value, given the value and the sort key.
        along_slices: Computes the carry-over from other slices, given their summaries and a window over them.
        combine: Merges the result within a slice with the carry-over to produce the final result.
    """

    value: Column
    along_rows: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    along_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _make_offset_fn(
    offset_fn: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: offset_fn(value).over(window)


def _make_cumulative_fn(
    aggregate: Callable[[Column], Column], end: int
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, end)
    )


def _make_extremum_measure(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[..., Column],
    end: int,
) -> WindowMeasure:
    return WindowMeasure(
        value,
        _make_cumulative_fn(aggregate, end),
        lambda column, _: aggregate(column),
        _make_cumulative_fn(aggregate, end),
        combine,
    )


def lag_value(value: Column) -> WindowMeasure:
    """Return a measure for the previous row's value, or null on a group's first row. `value` must be non-null."""
    return WindowMeasure(
        value, _make_offset_fn(lag), max_by, _make_offset_fn(lag), coalesce
    )


def lead_value(value: Column) -> WindowMeasure:
    """Return a measure for the next row's value, or null on a group's last row. `value` must be non-null."""
    return WindowMeasure(
        value, _make_offset_fn(lead), min_by, _make_offset_fn(lead), coalesce
    )


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum over all preceding rows, or null if they have no non-null value."""
    return _make_extremum_measure(value, F.max, greatest, -1)


def group_max(value: Column) -> WindowMeasure:
    """Return a measure for the maximum over the whole group."""
    return _make_extremum_measure(value, F.max, greatest, Window.unboundedFollowing)


def group_min(value: Column) -> WindowMeasure:
    """Return a measure for the minimum over the whole group."""
    return _make_extremum_measure(value, F.min, least, Window.unboundedFollowing)


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum, including the current row. `value` must be a non-null integer."""
    return WindowMeasure(
        value.cast("long"),
        _make_cumulative_fn(F.sum, Window.currentRow),
        lambda column, _: F.sum(column),
        _make_cumulative_fn(F.sum, -1),
        lambda slice_sum, preceding_sum: slice_sum + coalesce(preceding_sum, lit(0)),
    )


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within a group. Unlike `row_number`, the result is a long."""
    return running_sum(lit(1))


def ordered_scan(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **measures: WindowMeasure
) -> DataFrame:
    """Add a column for each measure, computed over a window partitioned by `keys` and sorted ascending by `order`."""
    return apply_by_group_size(
        rows, keys, lambda subset, scan: scan(subset, keys, order, **measures)
    )


def with_global_row_number(rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add a 1-based global row number. The rows are materialized, so the numbers are stable across reads."""
    # Break ties by source partition id, so that many rows with the same sort key can still be split.
    sorted_rows = (
        rows.withColumn("_origin", spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )
    materialized = materialize(
        sorted_rows.withColumns(
            {"_range": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    offsets, cumulative_count = {}, 0
    for partition_id, min_id, row_count in sorted(
        materialized.groupBy("_range").agg(F.min(name), count("*")).collect()
    ):
        offsets[partition_id], cumulative_count = (
            cumulative_count + 1 - min_id,
            cumulative_count + row_count,
        )
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return materialized.withColumn(
        name, col(name) + expr(f"array({offsets_sql})[_range]")
    ).drop("_range")


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform: GroupTransform,
    shuffle_first: bool = False,
) -> DataFrame:
    """Apply `transform(subset, scan)` to regular and oversized groups separately, and union the results.

    Use this to chain scans over the same keys: the keys are sampled once, and regular groups need
    only one shuffle for the whole chain. With `shuffle_first`, that shuffle runs before the transform,
    which avoids shuffling the columns that the first scan derives.
    """
    return make_group_splitter(rows, keys, shuffle_first)(rows, transform)


def make_group_splitter(
    reference_rows: DataFrame, keys: Sequence[str], shuffle_first: bool = False
) -> GroupSplitter:
    """Detect oversized groups once and return a splitter for any DataFrame with similar group sizes."""
    oversized_keys = _find_oversized_groups(reference_rows, keys)

    def split_and_apply(rows: DataFrame, transform: GroupTransform) -> DataFrame:
        regular_rows = (
            rows
            if oversized_keys is None
            else lookup_join(rows, oversized_keys, keys, "left_anti")
        )
        regular_result = transform(
            regular_rows.repartition(*keys) if shuffle_first else regular_rows,
            whole_scan,
        )
        if oversized_keys is None:
            return regular_result
        return regular_result.unionByName(
            transform(
                lookup_join(rows, oversized_keys, keys, "left_semi"),
                _sliced_scan_with_ties,
            )
        )

    return split_and_apply


def whole_scan(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **measures: WindowMeasure
) -> DataFrame:
    """Compute `ordered_scan` with a plain window, for groups known to be small."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: m.along_rows(m.value, window) for name, m in measures.items()}
    )


def sliced_scan(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **measures: WindowMeasure
) -> DataFrame:
    """Compute `ordered_scan` in slices, for groups known to be large.

    The input is read several times, so materialize it first. Rows that tie in `order` share a slice.
    """
    sort_key = struct(
        *(as_column(column).alias(f"_{i}") for i, column in enumerate(order))
    )
    sliced = _assign_slice_ids(rows, keys, sort_key)
    slice_keys = [*keys, "_slice"]

    summaries = sliced.groupBy(*slice_keys).agg(
        *(m.summarise(m.value, sort_key).alias(name) for name, m in measures.items())
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_columns = {name: f"_carried_{name}" for name in measures}
    carry_overs = summaries.select(
        *slice_keys,
        *(
            m.along_slices(col(name), cross_slice_window).alias(carry_columns[name])
            for name, m in measures.items()
        ),
    )

    # Only sliced groups need carry-overs, so the broadcast has at most two rows per slice boundary.
    carry_overs = broadcast(carry_overs.filter(col("_slice").isNotNull()))
    return (
        lookup_join(
            whole_scan(sliced, slice_keys, order, **measures), carry_overs, slice_keys
        )
        .withColumns(
            {
                name: m.combine(col(name), col(carry_columns[name]))
                for name, m in measures.items()
            }
        )
        .drop("_slice", *carry_columns.values())
    )


def _sliced_scan_with_ties(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **measures: WindowMeasure
) -> DataFrame:
    """Run `sliced_scan` with a materialized unique id as tiebreaker, so rows with equal sort keys can be split."""
    rows_with_id = materialize(
        rows.withColumn("_serial", monotonically_increasing_id())
    )
    return sliced_scan(rows_with_id, keys, [*order, "_serial"], **measures).drop(
        "_serial"
    )


def _get_max_group_rows(rows: DataFrame) -> int | None:
    setting = rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, None)
    return None if setting is None else int(setting)


def _find_oversized_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Detect oversized groups by sampling. Return their keys with a broadcast hint, or None if there are none."""
    spark, max_group_rows = rows.sparkSession, _get_max_group_rows(rows)
    fraction = min(1.0, _SAMPLES_PER_FULL_GROUP / (max_group_rows or SMALL_GROUP_ROWS))
    estimated_sizes = (
        rows.select(*keys)
        .sample(fraction, _SAMPLE_SEED)
        .groupingSets([keys, []], *keys)
        .agg(
            (count("*") / fraction).alias("_rows"),
            (grouping_id() > 0).alias("_is_total"),
        )
        .filter(col("_rows") > (max_group_rows or SMALL_GROUP_ROWS))
    )
    largest = (
        estimated_sizes.orderBy(desc("_is_total"), desc("_rows"))
        .limit(1 + MAX_SLICED_GROUPS)
        .toArrow()
    )
    total_rows, *group_sizes = largest["_rows"].to_pylist() or [0]
    max_group_rows = max_group_rows or total_rows / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    oversized = largest.slice(1, sum(size > max_group_rows for size in group_sizes))
    return (
        broadcast(
            spark.createDataFrame(oversized, estimated_sizes.schema).select(*keys)
        )
        if oversized.num_rows
        else None
    )


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Return `_cuts` for each group that needs slicing: ordered sort keys that split it into roughly equal slices."""
    step = _SAMPLES_PER_SLICE
    rows_per_slice = max(
        step,
        (_get_max_group_rows(rows) or SMALL_GROUP_ROWS) / 2,
        1.25 * rows.count() / MAX_CUTS,
    )
    sampled = rows.select(*keys, sort_key.alias("_sample")).sample(
        step / rows_per_slice, _SAMPLE_SEED
    )
    boundaries = F.filter(
        sort_array(collect_list("_sample")), lambda _, index: index % step == step - 1
    )
    return (
        sampled.limit(MAX_CUTS * step)
        .groupBy(*keys)
        .agg(boundaries.alias("_cuts"))
        .filter(F.size("_cuts") > 0)
    )


def _assign_slice_ids(
    rows: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Add `_slice`: the number of the group's boundaries at or below the row's sort key, or null if unsliced.

    The boundaries form a search tree of at most three levels, with one broadcast join per level.
    """
    # Materialize the sample so that the rows and the slice summaries use identical boundaries.
    boundaries = materialize(_sample_slice_boundaries(rows, keys, sort_key))
    max_boundary_count = boundaries.agg(F.max(F.size("_cuts"))).first()[0] or 1

    sliced = rows.withColumns({"_sort_key": sort_key, "_slice": lit(0)})
    for stride_bits in reversed(
        range(0, max_boundary_count.bit_length(), _BITS_PER_LEVEL)
    ):
        tree_level = broadcast(_build_tree_level(boundaries, keys, 2**stride_bits))
        sliced = _search_tree_node(
            lookup_join(sliced, tree_level, [*keys, "_slice"]), 2**stride_bits
        )
    return sliced.drop("_sort_key")


def _search_tree_node(rows: DataFrame, stride: int) -> DataFrame:
    """Advance `_slice` by `stride` for each boundary in `_node` at or below the row's sort key.

    The binary search is unrolled so that Spark's code generation can compile it.
    """
    boundary_count = col("_passed")
    rows = rows.withColumn("_passed", when(col("_node").isNotNull(), 0))
    for bit in reversed(range(_BITS_PER_LEVEL)):
        at_or_above_boundary = get("_node", boundary_count + (2**bit - 1)) <= col(
            "_sort_key"
        )
        rows = rows.withColumn(
            "_passed", boundary_count + when(at_or_above_boundary, 2**bit).otherwise(0)
        )
    return rows.withColumn("_slice", col("_slice") + boundary_count * stride).drop(
        "_node", "_passed"
    )


def _build_tree_level(
    boundaries: DataFrame, keys: Sequence[str], stride: int
) -> DataFrame:
    """Build a `_node` for each `_slice` reachable from the parent level, with every `stride`-th boundary in its range."""
    span = stride * 2**_BITS_PER_LEVEL

    def build_node(start: Column) -> Column:
        indices = sequence(start + stride - 1, start + span - 2, lit(stride))
        return struct(
            start.alias("_slice"),
            F.transform(indices, lambda index: get("_cuts", index)).alias("_node"),
        )

    return boundaries.select(
        *keys,
        inline(F.transform(sequence(lit(0), F.size("_cuts"), lit(span)), build_node)),
    )
