"""Test that parity sketches give a lower bound on symmetric difference size and are cheap to compare."""

import random
import re

import numpy as np
import pytest

from shiftledger.llm.parity import (
    difference_lower_bound,
    group_difference_lower_bound,
    sketch_columns,
    parity_sketches,
    shared_bit_aggregates,
)
from shiftledger.llm.words import counts_to_offsets
from tests.support import make_df, collect_rows

# Methods whose bytecode exceeds this size are interpreted by the JVM instead of JIT-compiled.
MAX_COMPILED_METHOD_BYTES = 8000
GROUP_SIZE = 3


@pytest.fixture
def sets():
    """Groups of three sets. All sets share a common core, and sets within a group share additional elements."""
    rng = random.Random(1)

    def random_set(count):
        return {rng.getrandbits(64) for _ in range(count)}

    core = random_set(500)
    return [
        core | group_elements | random_set(num_unique)
        for group_elements in map(random_set, (0, 1, 10, 20))
        for num_unique in range(GROUP_SIZE)
    ]


def _make_sketches(spark, sets):
    elements = np.array([element for members in sets for element in members], np.uint64)
    sketches = parity_sketches(
        elements, counts_to_offsets([len(members) for members in sets])
    ).to_pylist()
    input_rows = [(0, n, n // GROUP_SIZE, sketch) for n, sketch in enumerate(sketches)]
    return make_df(
        spark, "bucket int, member int, family int, parity array<bigint>", input_rows
    )


def _self_join_sketches(sketches):
    other_sketches = sketches.withColumnsRenamed(
        {name: f"other_{name}" for name in sketches.columns[1:]}
    )
    return sketches.join(other_sketches.hint("merge"), "bucket")


def test_lower_bounds_are_tight_and_never_exceed_true_difference(spark, sets):
    sketches = _make_sketches(spark, sets)
    member_pairs = _self_join_sketches(
        sketches.select("bucket", "member", *sketch_columns("parity"))
    )
    group_pairs = _self_join_sketches(
        sketches.groupBy("bucket", "family").agg(*shared_bit_aggregates("parity"))
    )
    group_bounds = {
        row[:2]: row[2]
        for row in collect_rows(
            group_pairs.select("family", "other_family", group_difference_lower_bound())
        )
    }
    member_bounds = collect_rows(
        member_pairs.select("member", "other_member", difference_lower_bound())
    )
    assert len(member_bounds) == len(sets) ** 2 and group_bounds[2, 3] >= 24
    for first, second, bound in member_bounds:
        assert (
            0.7 * len(sets[first] ^ sets[second])
            <= bound
            <= len(sets[first] ^ sets[second])
        )
        assert group_bounds[first // GROUP_SIZE, second // GROUP_SIZE] <= bound


def test_lower_bound_join_codegen_stays_under_jit_size_limit(spark, sets, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    group_sketches = (
        _make_sketches(session, sets)
        .groupBy("bucket", "family")
        .agg(*shared_bit_aggregates("parity"))
    )
    _self_join_sketches(group_sketches).filter(
        group_difference_lower_bound() < 20
    ).select("family", "other_family").explain("codegen")
    stages = re.findall(
        r"maxMethodCodeSize:(\d+)(.*?)Generated code",
        capsys.readouterr().out,
        re.DOTALL,
    )
    [size] = [int(size) for size, plan in stages if "SortMergeJoin" in plan]
    assert size < MAX_COMPILED_METHOD_BYTES
