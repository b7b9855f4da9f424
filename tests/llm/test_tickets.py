"""Tests that each row gets a distinct random key, regardless of duplicate input keys or partitioning."""

from shiftledger.llm import tickets
from tests.llm.support import uses_python_worker, with_conflicting_columns
from tests.support import make_df, collect_rows

SCHEMA = "doc_id bigint, text string"


def _collect_tickets(docs, seed=0):
    return collect_rows(
        tickets.with_random_keys(docs, ["doc_id"], "text", seed),
        "row.doc_id",
        "row.text",
        "ticket",
    )


def test_duplicate_and_null_key_rows_get_distinct_random_keys(spark, monkeypatch):
    monkeypatch.setattr(tickets, "LANE_ROWS", 7)
    input_rows = [
        *[(1, "same")] * 200,
        *[(None, None)] * 50,
        *((1, str(n)) for n in range(50)),
        (2, ""),
        (3, "same"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, SCHEMA, input_rows), "ticket", "row", "serial", "lane", "count"
    )
    keyed_rows = _collect_tickets(docs)
    assert [row[:2] for row in keyed_rows] == collect_rows(
        docs, "doc_id", "text"
    ) and len({row[2] for row in keyed_rows}) == len(input_rows)
    assert (
        keyed_rows
        == _collect_tickets(docs.repartition(5))
        != _collect_tickets(docs, seed=1)
    )
    assert not uses_python_worker(tickets.with_random_keys(docs, ["doc_id"], "text"))


def test_random_key_of_unique_row_is_unaffected_by_other_duplicates(spark):
    baseline = _collect_tickets(make_df(spark, SCHEMA, [(1, "a")]))
    assert (
        _collect_tickets(make_df(spark, SCHEMA, [(1, "a"), (2, "b"), (2, "b")]))[:1]
        == baseline
    )
    assert _collect_tickets(make_df(spark, SCHEMA, [])) == []
