"""DuckDB reference SQL for the worked-hours queries."""

from shiftledger.queries.common_sql import WORKED_MICROS, hours_between_sql, over
from shiftledger.queries.leave_sql import LEAVE_BOOKINGS, LEDGER_WITH_HOLIDAYS
from shiftledger.queries.ledger_sql import REMARKED_ROWS

_EVENTS = """
SELECT id AS ledger_id, employee_id, check_in, check_out, worked_hours, direction, log_time,
       log_time::DATE AS work_date
FROM (SELECT *, unnest(['IN', 'OUT']) AS direction, unnest([check_in, check_out]) AS log_time FROM ledger)
WHERE log_time IS NOT NULL"""
_EVENT_ORDER = "log_time, check_in, check_out NULLS LAST, direction, ledger_id"
_PENDING_EVENTS = f"{_EVENTS} AND worked_hours IS NULL"
_RANGE_EVENTS = (
    f"{_EVENTS} AND log_time::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'"
)

# Process each employee's dates in order, accumulating the check-ins whose hours are already filled.
_DAY_BY_DAY_EVENTS = f"""
WITH RECURSIVE pending AS ({_PENDING_EVENTS}), turns AS (
    SELECT employee_id, work_date, list({{'check_in': check_in, 'direction': direction}} ORDER BY {_EVENT_ORDER}) AS events,
           row_number() OVER (PARTITION BY employee_id ORDER BY work_date) AS turn
    FROM pending GROUP BY employee_id, work_date
), walk(employee_id, turn, filled) AS (
    SELECT employee_id, turn, []::TIMESTAMP[] FROM turns WHERE turn = 1
    UNION ALL
    SELECT employee_id, turn + 1, filled || [
        live[i].check_in FOR i IN range(1, len(live)) IF live[i].direction = 'IN' AND live[i + 1].direction = 'OUT'
    ]
    FROM (SELECT *, [e FOR e IN events IF NOT list_contains(filled, e.check_in)] AS live
          FROM walk JOIN turns USING (employee_id, turn))
)
SELECT pending.* FROM pending JOIN turns USING (employee_id, work_date) JOIN walk USING (employee_id, turn)
WHERE NOT list_contains(filled, check_in)"""


def _sequenced_events_sql(events_sql: str) -> str:
    return f"""
    SELECT *, row_number() OVER day AS event_no, lag(direction) OVER day AS direction_before,
           lag(log_time) OVER day AS time_before,
           bool_or(direction = 'IN') OVER (PARTITION BY employee_id, work_date) AS has_in
    FROM ({events_sql}) WINDOW day AS (PARTITION BY employee_id, work_date ORDER BY {_EVENT_ORDER})"""


def _invalid_days_sql(events_sql: str) -> str:
    return f"""
    SELECT employee_id, work_date, count(*) FILTER (direction = 'IN') AS repeated_ins,
           count(*) FILTER (direction = 'OUT') AS repeated_outs, min(log_time) AS first_fault
    FROM ({_sequenced_events_sql(events_sql)}) WHERE has_in AND direction = direction_before GROUP BY ALL"""


def _pair_hours_sql(events_sql: str) -> str:
    return f"""
    SELECT employee_id, work_date, event_no - 1 AS event_no, time_before AS check_in,
           {hours_between_sql('time_before', 'log_time')} AS hours
    FROM ({_sequenced_events_sql(events_sql)}) WHERE direction_before = 'IN' AND direction = 'OUT'"""


def _updated_ledger_sql(events_sql: str, updates_sql: str) -> str:
    return f"""
    SELECT l.* REPLACE (
        CASE WHEN w.event_no IS NULL THEN worked_hours ELSE w.hours END AS worked_hours,
        CASE WHEN f.work_date IS NULL THEN remarks ELSE 'Invalid entries' END AS remarks
    )
    FROM ledger l
    LEFT JOIN (
        SELECT * FROM ({updates_sql}) QUALIFY event_no = max(event_no) OVER (PARTITION BY employee_id, check_in)
    ) w ON w.employee_id = l.employee_id AND w.check_in = l.check_in
    LEFT JOIN ({_invalid_days_sql(events_sql)}) f ON f.employee_id = l.employee_id AND f.work_date = l.check_in::DATE"""


NUMBERED_EVENTS = f"""
SELECT employee_id, work_date AS event_date, event_no, log_time, direction, ledger_id
FROM ({_sequenced_events_sql(_RANGE_EVENTS)}) WHERE has_in"""

INVALID_DAYS = _invalid_days_sql(_EVENTS)
INVALID_PENDING_DAYS = _invalid_days_sql(_PENDING_EVENTS)
PAIR_HOURS = _pair_hours_sql(_RANGE_EVENTS)

VOIDED_HOURS = f"""
SELECT employee_id, work_date, event_no - 1 AS event_no, time_before AS check_in, NULL::DOUBLE AS hours
FROM ({_sequenced_events_sql(_RANGE_EVENTS)}) WHERE direction = direction_before"""

LEDGER_WITH_PENDING_HOURS = _updated_ledger_sql(
    _PENDING_EVENTS, _pair_hours_sql(_PENDING_EVENTS)
)
LEDGER_WITH_DAY_BY_DAY_HOURS = over(
    _updated_ledger_sql(
        "SELECT * FROM live_events", _pair_hours_sql("SELECT * FROM live_events")
    ),
    live_events=_DAY_BY_DAY_EVENTS,
)
LEDGER_WITH_RANGE_HOURS = _updated_ledger_sql(
    _RANGE_EVENTS, f"{PAIR_HOURS} UNION ALL {VOIDED_HOURS}"
)

_LEDGER_WITH_REBUILT_CREDITS = over(
    f"SELECT * FROM ledger UNION ALL BY NAME SELECT * EXCLUDE (leave_id) FROM ({LEAVE_BOOKINGS})",
    ledger=over(
        LEDGER_WITH_HOLIDAYS, ledger=f"SELECT * FROM ledger EXCEPT ALL {REMARKED_ROWS}"
    ),
)
LEDGER_AFTER_PENDING_RECALCULATION = over(
    LEDGER_WITH_DAY_BY_DAY_HOURS, ledger=_LEDGER_WITH_REBUILT_CREDITS
)
LEDGER_AFTER_RANGE_RECALCULATION = over(
    LEDGER_WITH_RANGE_HOURS, ledger=_LEDGER_WITH_REBUILT_CREDITS
)

_MONTHLY_TOTALS = f"""
SELECT employee_id, date_trunc('month', check_in)::DATE AS month_start, count(*) AS row_count,
       sum({WORKED_MICROS}) / 3.6e9 AS hours, count(*) FILTER (remarks = 'Invalid entries') AS flagged
FROM ledger GROUP BY ALL"""

RECALCULATION_IMPACT = f"""
SELECT employee_id, month_start, coalesce(b.row_count, 0) AS rows_before, coalesce(a.row_count, 0) AS rows_after,
       coalesce(b.hours, 0) AS hours_before, coalesce(a.hours, 0) AS hours_after,
       coalesce(a.flagged, 0) AS flagged_after
FROM ({_MONTHLY_TOTALS}) b
FULL JOIN ({over(_MONTHLY_TOTALS, ledger=LEDGER_AFTER_RANGE_RECALCULATION)}) a USING (employee_id, month_start)"""
