"""The organisation's attendance rules, and the labels that the tables use."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Source:
    """A badge reader source system: its `data_source` value and its exact direction labels for the main door."""

    name: str
    in_label: str
    out_label: str


# The two source systems: one uploads CSV exports, the other is read from its database.
FILE_SOURCE = Source("MSACCESS", "main door In", "main door Out")
DATABASE_SOURCE = Source("MSSQL", "in", "out")
SOURCES = (FILE_SOURCE, DATABASE_SOURCE)

# Remark and facility values that identify credit rows and invalid days in the ledger.
HOLIDAY_REMARK = "public holidays"
HOLIDAY_FACILITY = "PUBLIC_HOLIDAY"
LEAVE_REMARK = "LEAVE"
LEAVE_FACILITY = "LEAVE"
INVALID_REMARK = "Invalid entries"


@dataclass(frozen=True)
class Policy:
    """Working-time rules. Badge readers record local time and the ledger stores UTC.

    Attributes:
        zone: Local time zone, as an offset such as `+05:30` or a region such as `Europe/Berlin`.
        punch_hours: First and last local hour (inclusive) in which punches are paired.
        office_start, office_end: Start and end of office hours, as offsets from local midnight.
        day_hours, half_day_hours: Hours credited for a holiday or full leave day, and for a half day.
        weekend: Non-working days of the week; Monday is 0.
    """

    zone: str = "+05:30"
    punch_hours: tuple[int, int] = (5, 23)
    office_start: timedelta = timedelta(hours=10)
    office_end: timedelta = timedelta(hours=19)
    day_hours: float = 8.0
    half_day_hours: float = 4.0
    weekend: tuple[int, ...] = (calendar.SATURDAY, calendar.SUNDAY)

    def __post_init__(self) -> None:
        if self.office_start >= self.office_end:
            raise ValueError("the office day must end after it starts")
        if not set(self.weekend) < set(range(7)):
            raise ValueError("the weekend must be days 0 to 6 and leave a working day")

    @property
    def week_hours(self) -> float:
        """Expected hours in a full working week."""
        return self.day_hours * (7 - len(set(self.weekend)))


DEFAULT_POLICY = Policy()
