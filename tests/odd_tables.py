"""Small synthetic test tables with many ties, duplicates, nulls and boundary values."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

# Covers a year boundary, a weekend, holidays, and the start of daylight saving time in New York.
DATES = [
    *(date(2023, 12, 29) + timedelta(days=n) for n in range(7)),
    *(date(2024, 1, 23) + timedelta(days=n) for n in range(4)),
    date(2022, 12, 30),
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(2024, 3, 10),
]
EMPLOYEE_IDS = list(range(101, 113))
PERSON_IDS = [*range(1, 9), 101]
EMPLOYEE_CODES = [
    "E01",
    "e 01",
    "E02",
    "E03",
    "E1",
    "E012",
    "E0\t2",
    "Öp1",
    "öP1",
    "ÖP2",
    "дк7",
    "ДК7",
    "😀7",
    " ",
    "",
    None,
]
SITES = ["Site A", "Site B", "Site B", "site b ", " ", None]
NOTES = [None, None, None, None, None, None, "", "  ", "\t", "note"]
_HOUR = timedelta(hours=1)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "punches": _generate_punches(rng),
        "export_lines": _generate_export_lines(rng),
        "ledger": _generate_ledger(rng),
        "leaves": _generate_leaves(rng),
        "employees": [
            (
                employee_id,
                code,
                rng.choice([True] * 6 + [False, None]),
                rng.choice([1, 1, 1, 2, 3, 4, None]),
            )
            for employee_id, code in zip(
                EMPLOYEE_IDS,
                [' a,"b"\r\n', r"\N", *rng.sample(EMPLOYEE_CODES, 9)],
                strict=False,
            )
        ],
        "staff_resources": [(1, True), (2, False), (3, None)],
        "device_users": [
            (rng.choice([*PERSON_IDS, None]), rng.choice(EMPLOYEE_CODES))
            for _ in range(25)
        ],
        "id_map": [
            (
                rng.choice([*PERSON_IDS[2:], 50, 51, 52, None]),
                rng.choice([*EMPLOYEE_IDS, 1, None]),
                rng.choice(["MSSQL", "MSACCESS", "KIOSK", "mssql", None]),
                rng.choice(EMPLOYEE_CODES),
            )
            for _ in range(18)
        ]
        + [(3, 101, "KIOSK", None)] * 2,
        "leave_types": [(1, "Annual"), (2, "annual"), (3, None)],
        "holiday_years": [(1, 2023), (2, 2024), (3, 2024), (4, None)],
        "holiday_lines": [
            (1, date(2023, 12, 29), "Old"),
            (2, date(2024, 1, 1), "b"),
            (3, date(2024, 1, 1), "B"),
            (3, date(2024, 1, 26), None),
            (2, date(2024, 3, 10), "Sunday"),
            (2, None, "Undated"),
            (9, date(2024, 1, 24), "Lost"),
            (None, date(2024, 1, 10), "Unfiled"),
        ],
        "accounts": [(None,), ("HEAD\nOffice",), ("headoffice",), ("",)],
    }
    return {**tables, "ledger_repairs": _generate_repairs(rng, tables["ledger"])}


def _random_timestamp(rng: random.Random, dates: list[date] = DATES) -> datetime:
    jitter_us = rng.choice([0] * 8 + [-1, 1, 5_000_000, 600_000_000, -300_000_000])
    midnight = datetime.combine(rng.choice(dates), datetime.min.time())
    return midnight + rng.randrange(48) * _HOUR / 2 + timedelta(microseconds=jitter_us)


def _generate_punches(rng: random.Random) -> list[tuple]:
    directions = {
        "MSSQL": ["in", "out"] * 5 + ["IN", "out ", "main door Out", "", None],
        "MSACCESS": ["main door In", "main door Out"] * 5 + ["out", "denied", "", None],
    }
    events = []
    for _ in range(1200):
        source = rng.choice(["MSSQL"] * 8 + ["MSACCESS"] * 4 + ["mssql", None])
        event_time = None if rng.random() < 0.02 else _random_timestamp(rng)
        person_id = rng.choice([*PERSON_IDS, 1, 1, 1, None])
        code = rng.choice(EMPLOYEE_CODES) if rng.random() < 0.02 else None
        event = (
            event_time,
            person_id,
            code,
            rng.choice(directions.get(source, directions["MSSQL"])),
            source,
        )
        events += [(*event, rng.choice(SITES), rng.choice(NOTES))] * rng.choice(
            [1] * 9 + [2]
        )
    # Arrival order roughly follows event time, with some punches arriving hours or weeks late.
    events.sort(
        key=lambda event: (event[0] or _random_timestamp(rng))
        + rng.choice([0] * 8 + [3, 900]) * _HOUR
    )
    return [(7 * index - 50, *event) for index, event in enumerate(events)]


def _generate_export_line(rng: random.Random) -> str:
    event_time = rng.choice(
        [
            _random_timestamp(rng),
            datetime.combine(rng.choice(DATES), datetime.min.time()) + 9 * _HOUR,
        ]
    )
    timestamp = (
        f"{event_time + timedelta(seconds=rng.randrange(-6, 7)):%Y-%m-%d %H:%M:%S}"
    )
    person_id = rng.choice(PERSON_IDS[:6])
    fields = [
        rng.choice([timestamp] * 8 + [f'" {timestamp} "', ""]),
        rng.choice(
            [str(person_id)] * 8 + [f" 00{person_id}", f'"{person_id}"', "", '""']
        ),
        rng.choice([code for code in EMPLOYEE_CODES if code] + [""] * 200),
        rng.choice(
            ["", '"Doe, J."', '"say ""hi"""', "back\\", '"back\\"', '""""', "ÿ"]
        ),
        "",
        rng.choice(["door"] * 8 + ["Door", ""]),
        "",
        " ",
        rng.choice(
            ["main door In"] * 5 + ["main door Out"] * 3 + ["main door Out ", ""]
        ),
        "#",
        rng.choice(["", "", '"' + 'x"",' * 3000 + '"']),
    ]
    return ",".join(fields)


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    malformed_lines = [
        "",
        "a,b",
        "," * 11,
        "," * 10 + '"cut',
        "," * 10 + 'mid"quote',
        "," * 10 + '"closed"tail',
        *(
            f"2024-01-10 09:00:00,{pid}" + "," * 9
            for pid in ("x", "-1", " ", "1\t", "٣", "1" * 19)
        ),
        *(
            f"{time},1" + "," * 9
            for time in (
                "2023-02-29 09:00:00",
                "2024-01-10 24:00:00",
                "2024-1-10 09:00:00",
                " ",
            )
        ),
    ]
    files = {
        "b.csv": [_generate_export_line(rng) for _ in range(250)],
        "Z é.csv": [_generate_export_line(rng) for _ in range(250)]
        + ["not a time" + "," * 10],
        "a.csv": [_generate_export_line(rng) for _ in range(100)] + malformed_lines,
        "header only.csv": [],
    }
    return [
        (file_name, line_no if line_no < 9 else 2 * line_no, rng.choice(SITES), text)
        for file_name, lines in files.items()
        for line_no, text in enumerate(
            [rng.choice(['"header', _generate_export_line(rng)]), *lines], start=1
        )
    ]


def _generate_ledger(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(450):
        # Skew rows towards two employees; the others stay sparse enough to have free slots for half-day leave.
        employee_id = rng.choice(EMPLOYEE_IDS + EMPLOYEE_IDS[:2] * 4)
        check_in = _random_timestamp(rng)
        duration = rng.choice(
            [None, None, 0, 0.5, 1, 1, 2, 3.5, 4, 4, 8, 9, 24, 25, 49, -1, -26]
        )
        check_out = None if duration is None else check_in + duration * _HOUR
        hours = rng.choice(
            [None, None, None, duration, duration, duration, 0.0, -5.0, 1 / 3, 8.0]
        )
        remark = rng.choice([*NOTES, *NOTES, "Invalid entries", "LEAVE"])
        row = (
            employee_id,
            check_in,
            check_out,
            hours,
            remark,
            None,
            rng.choice([*SITES, "LEAVE", "PUBLIC_HOLIDAY"]),
        )
        rows += [row] * rng.choice([1] * 9 + [3])
    for employee_id, day, duration, remark in (
        (103, 1, 8, "public holidays"),
        (104, 1, 8, None),
        (105, 2, 9, None),
    ):
        start = datetime(2024, 1, day, 4, 30)
        rows.append(
            (
                employee_id,
                start,
                start + duration * _HOUR,
                8.0,
                remark,
                "old",
                "PUBLIC_HOLIDAY",
            )
        )
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(10_000), len(rows)), rows, strict=True)
    ]


def _generate_leaves(rng: random.Random) -> list[tuple]:
    rows = []
    for leave_id in rng.sample(range(10_000), 500):
        start = _random_timestamp(rng)
        end = start + rng.choice([0, 4, 4, 30, 200, -30]) * _HOUR
        rows.append(
            (
                leave_id,
                rng.choice([None, "", f"reason\n{leave_id}"]),
                rng.choice([start] * 20 + [None]),
                rng.choice([end] * 20 + [None]),
                rng.choice([*EMPLOYEE_IDS, None]),
                rng.choice([0.5] * 14 + [-0.5, 0.0, 1.0, 1.5, -2.0, 1e18, None]),
                rng.choice([1] * 9 + [2, 3, 9, None]),
                rng.choice(
                    ["validate"] * 6 + ["draft", "cancel", "Refuse", "refuse", None]
                ),
            )
        )
    return rows


def _generate_repairs(rng: random.Random, ledger: list[tuple]) -> list[tuple]:
    rows = []
    for repair_id in rng.sample(range(10_000), 400):
        target = rng.choice(ledger)
        # Create retime conflicts by reusing the employee's existing timestamps or sharing them across repairs.
        existing_times = rng.choice([row for row in ledger if row[1] == target[1]])[2:4]
        shared_times = datetime(2024, 1, 2, 3), datetime(2024, 1, 2, 4)
        times = rng.choice(
            [
                existing_times,
                shared_times,
                (None, None),
                (None, _random_timestamp(rng)),
                (_random_timestamp(rng), None),
            ]
        )
        action = rng.choice(
            ["remove"] * 4 + ["retime"] * 6 + ["Remove", "retime ", None]
        )
        ledger_id = rng.choice([target[0]] * 15 + [-1, None])
        rows.append(
            (
                repair_id,
                ledger_id,
                action,
                *times,
                rng.choice([True] * 5 + [False, None]),
            )
        )
    return rows
