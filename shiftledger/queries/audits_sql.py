"""DuckDB reference SQL for the audit queries."""

from shiftledger.queries.common_sql import (
    DOOR_SIDE,
    IS_WORK_ROW,
    WORKED_MICROS,
    UTC_OFFSET,
    hours_between_sql,
)
from shiftledger.queries.exports_sql import VALIDATED_LINES
from shiftledger.queries.sessions_sql import FILE_SESSIONS, STAGED_SESSIONS

DOOR_PUNCHES = f"""
SELECT *, {DOOR_SIDE} AS side FROM punches
WHERE side <> 'other' AND person_id IS NOT NULL AND log_date_time IS NOT NULL"""

STORED_HOURS_FAULTS = f"""
SELECT id, employee_id,
       CASE WHEN check_out IS NULL AND worked_hours IS NOT NULL THEN 'hours_while_open'
            WHEN span < 0 THEN 'reversed'
            WHEN span > 24 * 3.6e9 THEN 'too_long'
            WHEN check_out IS NOT NULL AND worked_hours IS NULL THEN 'missing_hours'
            WHEN abs({WORKED_MICROS} - span) > 1000000 THEN 'mismatch' END AS fault,
       worked_hours, span / 3.6e9 AS span_hours
FROM (SELECT *, epoch_us(check_out) - epoch_us(check_in) AS span FROM ledger WHERE {IS_WORK_ROW})
WHERE fault IS NOT NULL"""

OVERLAPPING_ROWS = """
WITH timed AS (SELECT * FROM ledger WHERE check_out > check_in)
SELECT a.id, a.employee_id, count(*) AS overlap_count,
       count(*) FILTER (b.facility IN ('LEAVE', 'PUBLIC_HOLIDAY')) AS credited_overlaps
FROM timed a JOIN timed b
  ON a.employee_id = b.employee_id AND a.id <> b.id AND a.check_in < b.check_out AND b.check_in < a.check_out
GROUP BY ALL"""

LEDGER_MISMATCHES = f"""
WITH expected AS (
    SELECT employee_id, check_in, check_out
    FROM (({STAGED_SESSIONS}) UNION ALL BY NAME ({FILE_SESSIONS})) JOIN id_map USING (person_id)
    WHERE employee_id IS NOT NULL
), recorded AS (
    SELECT employee_id, check_in, check_out FROM ledger WHERE {IS_WORK_ROW}
)
SELECT employee_id, check_in::DATE AS work_date, count(*) FILTER (side = 'both') AS in_both,
       count(*) FILTER (side = 'punches') AS only_punches, count(*) FILTER (side = 'ledger') AS only_ledger
FROM (
    SELECT *, 'both' AS side FROM (SELECT * FROM expected INTERSECT SELECT * FROM recorded)
    UNION ALL SELECT *, 'punches' FROM (SELECT * FROM expected EXCEPT SELECT * FROM recorded)
    UNION ALL SELECT *, 'ledger' FROM (SELECT * FROM recorded EXCEPT SELECT * FROM expected)
) GROUP BY ALL HAVING in_both + only_punches > 0 AND only_punches + only_ledger > 0"""

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS link_name, count(*) AS row_count, count(*) - count({column}) AS null_rows,
           count({column}) FILTER (t.id IS NULL) AS dangling_rows,
           count(DISTINCT {column}) FILTER (t.id IS NULL) AS dangling_values
    FROM {table} LEFT JOIN (SELECT id FROM {referenced_table}) t ON t.id = {column}"""
    for table, column, referenced_table in (
        ("ledger", "employee_id", "employees"),
        ("leaves", "employee_id", "employees"),
        ("id_map", "employee_id", "employees"),
        ("employees", "resource_id", "staff_resources"),
        ("leaves", "holiday_status_id", "leave_types"),
        ("holiday_lines", "year_id", "holiday_years"),
    )
)

PUNCH_FAULTS = f"""
SELECT data_source, facility, log_date_time::DATE AS punch_date, count(*) AS punch_count,
       count(*) - count(person_id) AS no_person, count(*) FILTER (hour(log_date_time) < 5) AS outside_hours,
       count(*) FILTER ({DOOR_SIDE} = 'other') AS other_direction,
       count(*) FILTER (regexp_matches(errors_desc, '[^ ]')) AS with_error, count(*) FILTER (id > first_id) AS resent
FROM (
    SELECT *, min(id) OVER (PARTITION BY log_date_time, person_id, direction, data_source, facility) AS first_id
    FROM punches
) GROUP BY ALL"""

LATE_PUNCHES = f"""
SELECT *, {hours_between_sql('log_date_time', 'latest_seen')} AS delay_hours
FROM (
    SELECT id AS punch_id, data_source, log_date_time,
           max(log_date_time) OVER (PARTITION BY data_source ORDER BY id) AS latest_seen
    FROM punches WHERE data_source IN ('MSSQL', 'MSACCESS')
) WHERE delay_hours > 1"""

READER_OUTAGES = """
SELECT *, (epoch_us(least(gap_end, gap_end::DATE + TIME '19:00:00'))
           - epoch_us(greatest(gap_start, gap_end::DATE + TIME '10:00:00'))) / 6e7 AS office_minutes
FROM (
    SELECT facility, lag(log_date_time) OVER (PARTITION BY facility ORDER BY log_date_time) AS gap_start,
           log_date_time AS gap_end
    FROM punches WHERE facility IS NOT NULL AND log_date_time IS NOT NULL
) WHERE gap_start::DATE = gap_end::DATE AND isodow(gap_end) <= 5 AND office_minutes >= 60"""

OVERNIGHT_STAYS = f"""
SELECT id AS in_id, out_id, person_id, data_source, facility, log_date_time - {UTC_OFFSET} AS check_in,
       out_time - {UTC_OFFSET} AS check_out, {hours_between_sql('log_date_time', 'out_time')} AS worked_hours
FROM (
    SELECT *, lead(id) OVER badge AS out_id, lead(side) OVER badge AS out_side,
           lead(log_date_time) OVER badge AS out_time
    FROM ({DOOR_PUNCHES}) WINDOW badge AS (PARTITION BY person_id, data_source ORDER BY log_date_time, id)
) WHERE side = 'IN' AND out_side = 'OUT' AND out_time::DATE = log_date_time::DATE + 1 AND worked_hours <= 16"""

CROSS_SITE_JUMPS = """
SELECT person_id, data_source, log_date_time::DATE AS punch_date, count(*) AS jumps, min(seconds) AS shortest_seconds
FROM (
    SELECT *, lag(site) OVER badge AS site_before,
           (epoch_us(log_date_time) - epoch_us(lag(log_date_time) OVER badge)) / 1e6 AS seconds
    FROM (SELECT *, lower(trim(facility, ' ')) AS site FROM punches)
    WHERE site <> '' AND person_id IS NOT NULL AND data_source IS NOT NULL AND log_date_time IS NOT NULL
    WINDOW badge AS (PARTITION BY person_id, data_source ORDER BY log_date_time, id)
) WHERE site <> site_before AND seconds <= 600 GROUP BY ALL"""

BUDDY_PAIRS = f"""
WITH swipes AS (
    SELECT person_id, fields[6] AS device, fields[9] AS status, log_date_time::DATE AS day, log_date_time,
           count(DISTINCT day) OVER (PARTITION BY person_id) AS days
    FROM ({VALIDATED_LINES})
    WHERE verdict = 'punch' AND day IS NOT NULL AND device IS NOT NULL AND status IN ('main door In', 'main door Out')
)
SELECT a.person_id AS person_a, b.person_id AS person_b, count(DISTINCT day) AS shared_days,
       a.days AS days_a, b.days AS days_b
FROM swipes a JOIN swipes b USING (device, status, day)
WHERE a.person_id < b.person_id AND abs(epoch(a.log_date_time) - epoch(b.log_date_time)) <= 5
GROUP BY ALL HAVING shared_days >= 5"""
