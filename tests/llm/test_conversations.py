"""Test conversation repair against an exhaustive search over edits. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from shiftledger.llm import conversations
from shiftledger.llm.conversations import (
    plan_repairs,
    build_repair_report,
    apply_turn_edits,
)
from shiftledger.llm.tables import CONVERSATIONS
from shiftledger.llm.turn_edits import (
    OPENING,
    EditCosts,
    get_closing_edits,
    find_min_cost_path,
    turn_edits,
    turn_step,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_rows

WHITESPACE = " \t\n\x0b\x0c\r"


def find_min_cost_repair(turns, costs=EditCosts()):
    """Return `(cost, audit, repaired turns)` for `(role, text, fault)` rows using uniform-cost search."""
    frontier, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(frontier)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        state = position, initials[-1:]
        if not re.fullmatch("s?(ua)*u?", initials) or state in visited:
            continue
        visited.add(state)
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        edits = [("I", costs.insert, 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            role, text, fault = turns[position]
            edits.append(("D", costs.delete, 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated * bool(fault)
                edits.append(("K", penalty, 1, [(role or "", text)]))
                edits += [
                    ("R", costs.rerole + penalty, 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_code, edit_cost, advance, added in edits:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + advance,
                    (*repaired, *added),
                ),
            )


def expected_report(input_rows):
    """Compute the expected repair report for `(conv_id, turn, role, text)` rows."""
    by_conversation, report = defaultdict(list), []
    for conv_id, *row in input_rows:
        by_conversation[conv_id].append(row)
    for conv_id, conv_rows in by_conversation.items():
        conv_rows.sort(key=lambda row: [(value is not None, value) for value in row])
        turns, seen = [], set()
        for _, role, text in conv_rows:
            last_char = (text or "").rstrip(WHITESPACE)[-1:]
            faults = {
                "blank": not last_char,
                "duplicate": (role, text) in seen,
                "truncated": last_char not in ".!?",
            }
            turns.append(
                (
                    role,
                    text,
                    next(
                        (fault for fault, detected in faults.items() if detected), None
                    ),
                )
            )
            seen.add((role, text))
        turn_numbers = {turn for turn, *_ in conv_rows} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = (
            sum(fault == kind for *_, fault in turns)
            for kind in ("blank", "duplicate", "truncated")
        )
        illegal_transitions = sum(
            (a[0] or "")[:1] + (b[0] or "")[:1] not in ("su", "ua", "au")
            for a, b in pairwise(turns)
        )
        cost, audit, repaired = find_min_cost_repair(turns)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        report.append(
            (conv_id, gaps, *fault_counts, illegal_transitions, cost, audit, digest)
        )
    return sorted(report, key=lambda row: (row[0] is None, row[0]))


def _random_turns(rng, conv_id, count):
    roles = ["user", "assistant"] * 5 + [
        "system",
        "system",
        "tool",
        "User",
        "agent",
        "",
        None,
    ]
    endings = [".", "!", "? \n", ".\xa0", "", " é"] + ["."] * 6
    for number in range(count):
        text = rng.choice(
            [
                None,
                "",
                WHITESPACE,
                *(f"turn {rng.randrange(2 * count)}{ending}" for ending in endings),
            ]
        )
        yield conv_id, rng.choice(
            [number] * 8 + [None, number + 1, 3 * number]
        ), rng.choice(roles), text


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=2, insert=1, truncated=1)]
)
def test_short_conversations_get_min_cost_edits_with_ties_broken_by_audit(costs):
    turn_types = [
        *((initial, None) for initial in "suax"),
        ("u", "truncated"),
        ("a", "blank"),
    ]
    for turns in (
        turns for length in range(5) for turns in product(turn_types, repeat=length)
    ):
        states = find_min_cost_path(
            [turn_step(*turn, costs) for turn in turns], OPENING, None, costs
        )
        steps = (
            turn_edits(before, *turn, costs)[after]
            for (before, after), turn in zip(pairwise(states), turns)
        )
        edits = sum(steps, []) + get_closing_edits(states[-1], costs)
        expected = find_min_cost_repair(
            [(initial, "", fault) for initial, fault in turns], costs
        )
        assert (
            sum(edit.cost for edit in edits),
            "".join(edit.edit for edit in edits),
        ) == expected[:2]


def test_repairs_match_hand_computed_example(spark):
    long_text = "word " * 200_000 + "end."
    input_rows = [
        (1, 0, "system", "Be brief."),
        *[(1, 1, "user", "Why?")] * 2,
        (1, 2, "user", long_text),
        (1, 5, "assistant", " "),
        (1, 6, "user", "And then"),
        (2, 0, "assistant", "Hello."),
    ]
    edits = plan_repairs(
        with_conflicting_columns(
            make_df(spark, CONVERSATIONS, input_rows),
            "index",
            "fault",
            "edit",
            "number",
            "digest",
        )
    )
    # Deleting the truncated turn costs 4; keeping it and inserting a reply costs 6. In conversation 2, "D" costs more than "IK".
    report = collect_rows(build_repair_report(edits).drop("repaired_sha256"))
    assert report == [(1, 2, 1, 1, 1, 2, 15, "KKDRDD"), (2, 0, 0, 0, 0, 0, 3, "IK")]
    assert collect_rows(apply_turn_edits(edits)) == [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 2, "assistant", long_text),
        (2, 0, "user", ""),
        (2, 1, "assistant", "Hello."),
    ]


def test_edge_case_repairs_match_reference(spark):
    rng = random.Random(1)
    input_rows = [
        turn
        for conv_id in (None, *range(300))
        for turn in _random_turns(rng, conv_id, rng.randint(1, 12))
    ]
    input_rows += [*input_rows[::9], (-1, None, None, None)]
    assert collect_rows(
        build_repair_report(plan_repairs(make_df(spark, CONVERSATIONS, input_rows)))
    ) == expected_report(input_rows)


def test_multilevel_chunked_repair_of_long_conversations_matches_reference(
    slicing_spark, monkeypatch
):
    monkeypatch.setattr(conversations, "CHUNK_STEPS", 7)
    rng = random.Random(2)
    input_rows = [
        turn
        for count in (3, 7, 8, 14, 49, 50, 300)
        for turn in _random_turns(rng, count, count)
    ]
    assert collect_rows(
        build_repair_report(
            plan_repairs(make_df(slicing_spark, CONVERSATIONS, input_rows))
        )
    ) == expected_report(input_rows)


def test_empty_input_produces_no_edits(spark):
    edits = plan_repairs(make_df(spark, CONVERSATIONS))
    assert (
        edits.isEmpty()
        and build_repair_report(edits).isEmpty()
        and apply_turn_edits(edits).isEmpty()
    )
