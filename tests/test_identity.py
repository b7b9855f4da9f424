"""Test employee code matching and identity resolution over the ID map."""

import itertools
import random

from shiftledger import DATABASE_SOURCE, FILE_SOURCE
from shiftledger.operators.identity import (
    get_employee_facilities,
    map_ids_from_directory,
    map_ids_from_punches,
)
from shiftledger.reports.identity import find_identity_clusters, suggest_code_matches
from shiftledger.sources.tables import DEVICE_USERS, EMPLOYEES, ID_MAP, PUNCHES
from tests.support import make_df, collect_rows


def test_code_matching_ignores_case_and_spaces(spark):
    employees = make_df(
        spark,
        EMPLOYEES,
        [(1, "É01", True), (2, "E02", False), (3, "", True), (4, None, True)],
    )
    raw_codes = [
        (7, "é 01"),
        (7, " É01"),
        (None, "É01"),
        (8, "É\t01"),
        (9, "E02"),
        (10, ""),
        (11, None),
        (12, "  "),
    ]
    punches = make_df(
        spark,
        PUNCHES,
        [(n, None, person_id, code) for n, (person_id, code) in enumerate(raw_codes)],
    )

    expected = [(7, 1, "É01"), (12, 3, ""), (None, 1, "É01")]
    columns = ("person_id", "employee_id", "emp_code")
    assert collect_rows(map_ids_from_punches(punches, employees), *columns) == expected
    assert (
        collect_rows(
            map_ids_from_directory(make_df(spark, DEVICE_USERS, raw_codes), employees),
            *columns
        )
        == expected
    )


def test_facilities_distinguish_unlabelled_from_unmapped_employees(spark):
    employees = make_df(spark, EMPLOYEES, [(1,), (2,), (3,), (4,)])
    mappings = [
        (7, 1, "MSSQL"),
        (8, 1, "MSACCESS"),
        (None, 2, "MSSQL"),
        (9, 3, None),
        (9, 5, "MSSQL"),
    ]
    id_map = make_df(spark, ID_MAP, mappings)
    facilities = get_employee_facilities(
        employees, id_map, {FILE_SOURCE: "North", DATABASE_SOURCE: "South"}
    )
    assert collect_rows(facilities, "employee_id", "facilities") == [
        (1, "North,South"),
        (2, "South"),
        (3, ""),
        (4, None),
    ]


def test_suggests_all_codes_at_edit_distance_one(spark):
    all_codes = [
        "".join(chars)
        for length in range(1, 5)
        for chars in itertools.product("AЖ😀", repeat=length)
    ]
    employee_codes = all_codes[::2]
    unmatched_codes = all_codes[1::2]

    def is_within_one_edit(a, b):
        edits = itertools.product(range(len(a) + 1), (0, 1), (0, 1))
        return any(
            a[:i] == b[:i] and a[i + skip_a :] == b[i + skip_b :]
            for i, skip_a, skip_b in edits
        )

    suggestions = suggest_code_matches(
        make_df(spark, DEVICE_USERS, list(enumerate(all_codes))),
        make_df(
            spark, EMPLOYEES, [(n, code, True) for n, code in enumerate(employee_codes)]
        ),
    )
    expected = sorted(
        (a, b)
        for a in unmatched_codes
        for b in employee_codes
        if is_within_one_edit(a, b)
    )
    assert collect_rows(suggestions, "typed_code", "emp_id") == expected


def test_clusters_handle_long_chains_and_high_degree_badges(spark):
    chain = random.Random(3).sample(range(1000, 2000), 300)
    edges = [
        (person_id, employee_id)
        for person_id in range(299)
        for employee_id in chain[person_id : person_id + 2]
    ]
    edges += [(1000, employee_id) for employee_id in range(200)] + [
        (5000, 5000),
        (None, 6000),
        (6000, None),
    ]

    assert collect_rows(find_identity_clusters(make_df(spark, ID_MAP, edges * 2))) == [
        *((employee_id, 0, 200, 1) for employee_id in range(200)),
        *((employee_id, min(chain), 300, 299) for employee_id in sorted(chain)),
        (5000, 5000, 1, 1),
    ]
