"""DuckDB reference SQL for the holiday and leave queries."""

from shiftledger.queries.common_sql import UTC_OFFSET
from shiftledger.queries.ledger_sql import DAILY_SUMMARY
from shiftledger.scaling.ranges import CHUNK_STEPS

HOLIDAY_CREDITS = """
WITH holidays AS (
    SELECT holiday_date, min(holiday_name) AS name FROM holiday_lines
    WHERE holiday_date IS NOT NULL
      AND year_id IN (SELECT id FROM holiday_years WHERE holiday_year = 2024)
      AND EXISTS (SELECT 1 FROM accounts WHERE lower(account_name) LIKE '%head%office%')
    GROUP BY holiday_date
)
SELECT id AS employee_id, holiday.holiday_date + TIME '04:30:00' AS check_in,
       holiday.holiday_date + TIME '12:30:00' AS check_out, 8::DOUBLE AS worked_hours,
       'public holidays' AS remarks, holiday.name AS description, 'PUBLIC_HOLIDAY' AS facility
FROM (
    SELECT id, unnest((SELECT list(holidays) FROM holidays)) AS holiday FROM employees
    WHERE active AND resource_id IN (SELECT id FROM staff_resources WHERE active)
)"""

NEW_HOLIDAY_CREDITS = f"SELECT * FROM ({HOLIDAY_CREDITS}) ANTI JOIN ledger USING (employee_id, check_in, check_out)"
LEDGER_WITH_HOLIDAYS = f"SELECT * FROM ledger UNION ALL BY NAME {NEW_HOLIDAY_CREDITS}"

LEAVE_REQUESTS = f"""
SELECT id AS leave_id, employee_id, holiday_status_id AS leave_type_id, private_name AS description,
       (date_from + {UTC_OFFSET})::DATE AS first_date, (date_to + {UTC_OFFSET})::DATE AS last_date,
       abs(number_of_days) AS days_asked
FROM leaves
WHERE holiday_status_id IN (SELECT id FROM leave_types) AND leave_state <> 'refuse' AND year(date_from) = 2024"""


def _leave_days_sql(condition: str) -> str:
    return f"""
    SELECT *, count(*) OVER (PARTITION BY leave_id ORDER BY leave_date) AS day_no, days_asked < 1 AS half_day
    FROM (SELECT *, first_date + unnest(range(last_date - first_date + 1))::INT AS leave_date FROM ({LEAVE_REQUESTS}))
    WHERE {condition}"""


def _bookings_sql(slots_sql: str, worked_hours_expr: str) -> str:
    return f"""
    SELECT leave_id, employee_id, check_in, check_out, ({worked_hours_expr})::DOUBLE AS worked_hours,
           'LEAVE' AS remarks, description, 'LEAVE' AS facility
    FROM ({slots_sql})"""


def _half_day_placement_sql(half_days_sql: str) -> str:
    return f"""
    SELECT *,
           epoch_us((first_in + {UTC_OFFSET})::TIME) - epoch_us(TIME '10:00:00') AS late,
           epoch_us(TIME '19:00:00') - epoch_us((last_out + {UTC_OFFSET})::TIME) AS early,
           CASE WHEN (total_hours > 0 AND total_hours < 8) IS NOT TRUE THEN 'default'
                WHEN (late > 0 AND early > 0) IS NOT TRUE THEN 'none'
                WHEN late < early THEN 'after_work'
                ELSE 'before_work' END AS placement,
           CASE placement WHEN 'default' THEN leave_date + TIME '04:30:00'
                          WHEN 'after_work' THEN last_out
                          WHEN 'before_work' THEN first_in - INTERVAL 4 HOUR END AS check_in
    FROM ({half_days_sql})"""


_LEAVE_DAY_COLUMNS = "leave_id, leave_date, employee_id, day_no, half_day"
_WORKING_DATES = _leave_days_sql(
    """
    isodow(leave_date) <= 5
    AND NOT EXISTS (SELECT 1 FROM ledger WHERE remarks = 'public holidays' AND check_in::DATE = leave_date)"""
)
_LEAVE_DAYS = f"SELECT * FROM ({_WORKING_DATES}) WHERE day_no - 1 < days_asked"
_EMPLOYEE_DAYS = f"{_LEAVE_DAYS} AND employee_id IS NOT NULL"
_DAYS_WITH_WORK = f"""
SELECT d.*, first_in, last_out, total_hours FROM ({_EMPLOYEE_DAYS}) d
LEFT JOIN ({DAILY_SUMMARY}) w ON w.employee_id = d.employee_id AND work_date = leave_date"""
_SLOTS = f"SELECT *, check_in + INTERVAL 4 HOUR AS check_out FROM ({_half_day_placement_sql(_DAYS_WITH_WORK)}) WHERE half_day"

REQUESTED_DATES = f"SELECT {_LEAVE_DAY_COLUMNS} FROM ({_leave_days_sql('true')})"
REQUESTED_WORKING_DATES = f"SELECT {_LEAVE_DAY_COLUMNS} FROM ({_WORKING_DATES})"
LEAVE_WORKING_DAYS = f"SELECT {_LEAVE_DAY_COLUMNS} FROM ({_LEAVE_DAYS})"

CAPPED_DATES = f"""
SELECT leave_id, days_asked, coalesce(list_sort(list(leave_date) FILTER (leave_date IS NOT NULL)), []) AS dates
FROM ({LEAVE_REQUESTS}) LEFT JOIN (SELECT leave_id, leave_date FROM ({_LEAVE_DAYS})) USING (leave_id)
WHERE first_date <= last_date GROUP BY leave_id, days_asked, (leave_date - first_date) // {CHUNK_STEPS}"""

HALF_DAY_SLOTS = f"SELECT leave_id, employee_id, leave_date, placement, check_in, check_out FROM ({_SLOTS})"
ADJACENT_HALF_DAYS = _bookings_sql(
    f"{_SLOTS} AND placement IN ('after_work', 'before_work')", "4"
)
DEFAULT_HALF_DAYS = _bookings_sql(f"{_SLOTS} AND placement = 'default'", "4")
FULL_DAYS = _bookings_sql(
    f"""
    SELECT *, leave_date + TIME '04:30:00' AS check_in, leave_date + TIME '13:30:00' AS check_out
    FROM ({_EMPLOYEE_DAYS}) WHERE NOT half_day""",
    "8",
)

LEAVE_BOOKINGS = f"""
SELECT * FROM ({FULL_DAYS} UNION ALL {ADJACENT_HALF_DAYS} UNION ALL {DEFAULT_HALF_DAYS})
ANTI JOIN ledger USING (employee_id, check_in, check_out)
QUALIFY leave_id = min(leave_id) OVER (PARTITION BY employee_id, check_in, check_out)"""

_NEXT_BOOKING_STEP = """
SELECT * REPLACE (
    least(first_in, list_min([b.check_in FOR b IN seen])) AS first_in,
    greatest(last_out, list_max([b.check_out FOR b IN seen])) AS last_out,
    coalesce(total_hours, 0) + coalesce(list_sum([b.credit FOR b IN seen]), 0) AS total_hours
)
FROM (SELECT *, [b FOR b IN booked IF b.check_in::DATE = leave_date] AS seen
      FROM walk JOIN turns USING (employee_id, turn))"""

# The recursive CTE processes each employee's leave days in request order, accumulating the bookings.
LEAVE_BOOKINGS_IN_REQUEST_ORDER = _bookings_sql(
    f"""
    WITH RECURSIVE turns AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY leave_id, leave_date) AS turn
        FROM ({_DAYS_WITH_WORK})
    ), walk(employee_id, turn, booked) AS (
        SELECT employee_id, turn,
               []::STRUCT(leave_id BIGINT, check_in TIMESTAMP, check_out TIMESTAMP, credit INT, description VARCHAR)[]
        FROM turns WHERE turn = 1
        UNION ALL
        SELECT employee_id, turn + 1,
               CASE WHEN starts IS NULL
                      OR len([b FOR b IN booked IF b.check_in = starts AND b.check_out = ends]) > 0
                      OR EXISTS (SELECT 1 FROM ledger l WHERE l.employee_id = t.employee_id
                                 AND l.check_in = starts AND l.check_out = ends) THEN booked
                    ELSE list_append(booked, {{
                        'leave_id': leave_id, 'check_in': starts, 'check_out': ends,
                        'credit': if(half_day, 4, 8), 'description': description
                    }}) END
        FROM (SELECT *, if(half_day, check_in, leave_date + TIME '04:30:00') AS starts,
                     starts + to_hours(if(half_day, 4, 9)) AS ends
              FROM ({_half_day_placement_sql(_NEXT_BOOKING_STEP)})) t
    )
    SELECT employee_id, unnest(arg_max(booked, turn), recursive := true) FROM walk GROUP BY employee_id""",
    "credit",
)

REQUEST_OUTCOMES = f"""
SELECT id AS leave_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM leave_types t WHERE t.id = holiday_status_id) THEN 'unknown_type'
            WHEN coalesce(leave_state, 'refuse') = 'refuse' THEN 'refused'
            WHEN year(date_from) IS DISTINCT FROM 2024 THEN 'other_year'
            WHEN employee_id IS NULL THEN 'no_employee'
            WHEN days IS NULL THEN 'no_working_day'
            WHEN booked IS NULL THEN 'not_booked'
            WHEN booked < days THEN 'partly_booked'
            ELSE 'booked' END AS outcome,
       coalesce(days, 0) AS working_days, coalesce(booked, 0) AS booked_rows, coalesce(hours, 0) AS booked_hours
FROM leaves
LEFT JOIN (SELECT leave_id AS id, count(*) AS days FROM ({_LEAVE_DAYS}) GROUP BY ALL) USING (id)
LEFT JOIN (
    SELECT leave_id AS id, count(*) AS booked, sum(worked_hours) AS hours FROM ({LEAVE_BOOKINGS}) GROUP BY ALL
) USING (id)"""

DOUBLE_BOOKED_DAYS = f"""
SELECT employee_id, leave_date, list(leave_id ORDER BY leave_id) AS leave_ids,
       sum(if(half_day, 4, 8))::BIGINT AS claimed_hours
FROM ({_EMPLOYEE_DAYS}) GROUP BY ALL HAVING count(*) > 1"""

USAGE_BY_TYPE = f"""
SELECT *, sum(leave_days) OVER (PARTITION BY employee_id, leave_type_id ORDER BY month_start) AS days_so_far
FROM (
    SELECT employee_id, leave_type_id, date_trunc('month', leave_date)::DATE AS month_start, type_name,
           count(DISTINCT leave_id) AS requests, sum(if(half_day, 0.5, 1))::DOUBLE AS leave_days
    FROM ({_EMPLOYEE_DAYS}) JOIN leave_types ON id = leave_type_id GROUP BY ALL
)"""
