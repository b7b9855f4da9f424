"""Reference DuckDB SQL for the timesheet and staffing queries."""

from shiftledger.queries.common_sql import (
    IS_WORK_ROW,
    LOCAL_DATE,
    LOCAL_MONTH,
    WORKED_MICROS,
    UTC_OFFSET,
)
from shiftledger.queries.identity_sql import EMPLOYEE_FACILITIES
from shiftledger.queries.ledger_sql import DAILY_SUMMARY

_IS_HOLIDAY = "EXISTS (SELECT 1 FROM holiday_lines WHERE holiday_date = local_date)"

ATTENDANCE_REPORT = f"""
SELECT employee_id, work_date, emp_id, facilities, first_in, last_out, total_hours, row_count, pending_rows, invalid
FROM ({DAILY_SUMMARY}) LEFT JOIN ({EMPLOYEE_FACILITIES}) USING (employee_id) LEFT JOIN employees ON id = employee_id"""

MONTHLY_TIMESHEET = f"""
SELECT employee_id, {LOCAL_MONTH} AS month_start, emp_id,
       count(DISTINCT {LOCAL_DATE}) FILTER ({IS_WORK_ROW}) AS days_present,
       coalesce(sum({WORKED_MICROS}) FILTER ({IS_WORK_ROW}), 0) / 3.6e9 AS work_hours,
       coalesce(sum({WORKED_MICROS}) FILTER (facility = 'LEAVE'), 0) / 3.6e9 AS leave_hours,
       coalesce(sum({WORKED_MICROS}) FILTER (facility = 'PUBLIC_HOLIDAY'), 0) / 3.6e9 AS holiday_hours,
       count(*) FILTER (worked_hours IS NULL OR remarks = 'Invalid entries') AS unsettled_rows
FROM ledger LEFT JOIN employees e ON e.id = employee_id GROUP BY ALL"""

MUSTER_ROLL = f"""
SELECT employee_id, local_date,
       CASE WHEN work_rows > 0 THEN 'present' WHEN isodow(local_date) > 5 THEN 'weekend'
            WHEN {_IS_HOLIDAY} THEN 'holiday' WHEN leave_rows > 0 THEN 'leave' ELSE 'absent' END AS day_status,
       coalesce(micros, 0) / 3.6e9 AS credited_hours
FROM (SELECT id AS employee_id, DATE '2023-12-01' + unnest(range(31))::INT AS local_date FROM employees WHERE active)
LEFT JOIN (
    SELECT employee_id, {LOCAL_DATE} AS local_date, count(*) FILTER ({IS_WORK_ROW}) AS work_rows,
           count(*) FILTER (facility = 'LEAVE') AS leave_rows, sum({WORKED_MICROS}) AS micros
    FROM ledger GROUP BY ALL
) USING (employee_id, local_date)"""

ABSENCE_SPELLS = f"""
WITH accounted AS (
    SELECT DISTINCT employee_id, {LOCAL_DATE} AS local_date, true AS seen
    FROM ledger WHERE facility IS DISTINCT FROM 'PUBLIC_HOLIDAY'
), calendar AS (
    SELECT employee_id, min(local_date) + unnest(range(max(local_date) - min(local_date) + 1))::INT AS local_date
    FROM accounted GROUP BY employee_id
), numbered AS (
    SELECT *, count(seen) OVER (PARTITION BY employee_id ORDER BY local_date) AS seen_so_far,
           count(seen) OVER (PARTITION BY employee_id) AS seen_in_all
    FROM calendar LEFT JOIN accounted USING (employee_id, local_date)
    WHERE isodow(local_date) <= 5 AND NOT {_IS_HOLIDAY}
)
SELECT employee_id, min(local_date) AS first_date, max(local_date) AS last_date, count(*) AS working_days
FROM numbered WHERE seen IS NULL AND seen_so_far BETWEEN 1 AND seen_in_all - 1
GROUP BY employee_id, seen_so_far HAVING count(*) >= 3"""

WORK_ON_DAYS_OFF = f"""
WITH dated AS (SELECT *, {LOCAL_DATE} AS local_date FROM ledger)
SELECT * FROM (
    SELECT employee_id, local_date, isodow(local_date) > 5 AS weekend,
           local_date IN (SELECT local_date FROM dated WHERE remarks = 'public holidays') AS holiday,
           count(*) FILTER (facility = 'LEAVE' AND worked_hours >= 8) > 0 AS on_leave,
           count(*) FILTER ({IS_WORK_ROW}) AS work_rows,
           coalesce(sum({WORKED_MICROS}) FILTER ({IS_WORK_ROW}), 0) / 3.6e9 AS work_hours
    FROM dated GROUP BY employee_id, local_date
) WHERE work_rows > 0 AND (weekend OR holiday OR on_leave)"""

PUNCTUALITY = f"""
SELECT employee_id, date_trunc('month', local_date)::DATE AS month_start, count(*) AS days_worked,
       count(*) FILTER (late > 0) AS late_days, count(*) FILTER (early > 0) AS early_days,
       coalesce(sum(late) FILTER (late > 0), 0) / 6e7 AS late_minutes,
       coalesce(sum(early) FILTER (early > 0), 0) / 6e7 AS early_minutes
FROM (
    SELECT employee_id, {LOCAL_DATE} AS local_date,
           epoch_us(min(check_in) + {UTC_OFFSET}) - epoch_us(local_date + TIME '10:00:00') AS late,
           epoch_us(local_date + TIME '19:00:00') - epoch_us(max(check_out) + {UTC_OFFSET}) AS early
    FROM ledger WHERE {IS_WORK_ROW} GROUP BY employee_id, local_date
) WHERE isodow(local_date) <= 5 GROUP BY ALL"""

WEEKLY_OVERTIME = f"""
SELECT employee_id, week_start, micros / 3.6e9 AS credited_hours, greatest(surplus, 0) / 3.6e9 AS overtime_hours,
       sum(surplus) OVER (PARTITION BY employee_id ORDER BY week_start) / 3.6e9 AS balance_hours, pending_rows
FROM (
    SELECT employee_id, date_trunc('week', {LOCAL_DATE})::DATE AS week_start, coalesce(sum({WORKED_MICROS}), 0) AS micros,
           micros - 40 * 3600000000 AS surplus, count(*) - count(worked_hours) AS pending_rows
    FROM ledger GROUP BY employee_id, week_start
)"""

ROLLING_HOURS = f"""
WITH days AS (
    SELECT employee_id, {LOCAL_DATE} AS local_date, coalesce(sum({WORKED_MICROS}), 0) AS micros
    FROM ledger WHERE {IS_WORK_ROW} GROUP BY ALL
)
SELECT d.employee_id, d.local_date, d.micros / 3.6e9 AS day_hours,
       sum(e.micros) FILTER (d.local_date - e.local_date < 7) / 3.6e9 AS hours_7d, sum(e.micros) / 3.6e9 AS hours_28d,
       count(*) FILTER (d.local_date - e.local_date < 7) AS days_7d
FROM days d JOIN days e ON e.employee_id = d.employee_id AND d.local_date - e.local_date BETWEEN 0 AND 27
GROUP BY d.employee_id, d.local_date, d.micros"""


def _overlap_counts_sql(intervals: str, keys: str) -> str:
    """Build SQL that counts the intervals covering each segment between a group's consecutive endpoints."""
    return f"""
    SELECT {keys}, moment AS starts, lead(moment) OVER along AS ends, sum(sum(change)) OVER along AS depth
    FROM (SELECT {keys}, unnest([starts, ends]) AS moment, unnest([1, -1]) AS change FROM ({intervals}))
    GROUP BY {keys}, moment WINDOW along AS (PARTITION BY {keys} ORDER BY moment)"""


_LOCAL_INTERVALS = f"""
SELECT employee_id, facility, {LOCAL_DATE} AS local_date, check_in + {UTC_OFFSET} AS starts, check_out + {UTC_OFFSET} AS ends
FROM ledger WHERE {IS_WORK_ROW} AND check_out > check_in"""


def _presence_by_period_sql(unit: str) -> str:
    """Build SQL for presence intervals per employee and facility, split at hour or day boundaries."""
    return f"""
    SELECT facility, employee_id, period, greatest(s.starts, period) AS starts,
           least(s.ends, period + INTERVAL 1 {unit}) AS ends
    FROM (SELECT *, unnest(range(date_trunc('{unit}', starts)::TIMESTAMP, ends, INTERVAL 1 {unit})) AS period
          FROM ({_overlap_counts_sql(_LOCAL_INTERVALS, 'facility, employee_id')}) WHERE depth > 0 AND facility IS NOT NULL) s"""


PRESENCE_AND_BREAKS = f"""
SELECT employee_id, local_date, count(*) FILTER (depth = 0) AS stays,
       sum(micros) FILTER (depth > 0) / 3.6e9 AS presence_hours,
       coalesce(sum(micros) FILTER (depth = 0), 0) / 3.6e9 AS break_hours,
       coalesce(max(micros) FILTER (depth = 0), 0) / 3.6e9 AS longest_break_hours,
       sum(micros * (depth - 1)) FILTER (depth > 0) / 3.6e9 AS overlap_hours
FROM (
    SELECT *, epoch_us(ends) - epoch_us(starts) AS micros FROM ({_overlap_counts_sql(_LOCAL_INTERVALS, 'employee_id, local_date')})
) GROUP BY ALL"""

FACILITY_ROLLUP = f"""
SELECT CASE grouping(facility, month_start) WHEN 0 THEN 'facility_month' WHEN 1 THEN 'facility' ELSE 'total' END
           AS grain,
       facility, month_start, count(*) AS session_count, count(DISTINCT employee_id) AS employee_count,
       coalesce(sum({WORKED_MICROS}), 0) / 3.6e9 AS total_hours
FROM (SELECT *, {LOCAL_MONTH} AS month_start FROM ledger WHERE {IS_WORK_ROW})
GROUP BY ROLLUP (facility, month_start) HAVING count(*) > 0"""

PEAK_OCCUPANCY = f"""
SELECT facility, period::DATE AS local_date, depth::BIGINT AS peak_employees, starts AS peak_time
FROM ({_overlap_counts_sql(_presence_by_period_sql('day'), 'facility, period')})
QUALIFY row_number() OVER (PARTITION BY facility, period ORDER BY depth DESC, starts) = 1"""

HOURLY_STAFFING = f"""
SELECT facility, period AS hour_start, count(DISTINCT employee_id) AS employee_count,
       sum(epoch_us(ends) - epoch_us(starts)) / 3.6e9 AS employee_hours
FROM ({_presence_by_period_sql('hour')}) GROUP BY ALL"""
