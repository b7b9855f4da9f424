"""DuckDB reference SQL for the session queries."""

from shiftledger.queries.common_sql import UTC_OFFSET, hours_between_sql, over
from shiftledger.queries.identity_sql import MAP_FROM_DIRECTORY

_IS_CLEAN = "trim(coalesce(errors_desc, ''), ' ') = ''"

DATABASE_PUNCHES = "SELECT * FROM punches WHERE data_source = 'MSSQL'"
PUNCHES_IN_HOURS = "SELECT * FROM punches WHERE log_date_time::TIME >= TIME '05:00:00'"
CLEAN_PUNCHES = f"SELECT * FROM punches WHERE {_IS_CLEAN}"

PUNCH_DAYS = """
SELECT data_source, person_id, log_date_time::DATE AS punch_date, count(*) AS punch_count
FROM punches WHERE data_source IN ('MSSQL', 'MSACCESS') GROUP BY ALL"""


def _collapse_punches_sql(condition: str) -> str:
    return f"""
    SELECT id, person_id, log_date_time::DATE AS punch_date, log_date_time, direction, data_source, facility,
           count(*) OVER (PARTITION BY person_id, punch_date ORDER BY log_date_time, id) = 1 AS opens_day
    FROM ({PUNCHES_IN_HOURS}) WHERE person_id IS NOT NULL AND ({condition})
    QUALIFY nullif(direction, '') IS DISTINCT FROM
            lead(nullif(direction, '')) OVER (PARTITION BY person_id, punch_date ORDER BY id)"""


def _drop_leading_out_sql(collapsed_sql: str, out_label: str) -> str:
    return f"SELECT * FROM ({collapsed_sql}) WHERE NOT opens_day OR direction IS DISTINCT FROM '{out_label}'"


def _number_punches_sql(
    punches_sql: str, source: str, in_label: str, out_label: str
) -> str:
    return f"""
    SELECT *, direction = '{in_label}' AS is_in,
           count(*) OVER (PARTITION BY person_id, punch_date, direction ORDER BY log_date_time, id) AS session_no
    FROM ({punches_sql}) WHERE data_source = '{source}' AND direction IN ('{in_label}', '{out_label}')"""


def _pair_punches_sql(numbered_sql: str) -> str:
    return f"""
    SELECT id AS punch_id, person_id, log_date_time AS check_in,
           max(log_date_time) FILTER (NOT is_in) OVER (PARTITION BY person_id, punch_date, session_no) AS check_out,
           facility
    FROM ({numbered_sql}) QUALIFY is_in"""


def _to_utc_sql(sessions_sql: str) -> str:
    return f"SELECT * REPLACE (check_in - {UTC_OFFSET} AS check_in, check_out - {UTC_OFFSET} AS check_out) FROM ({sessions_sql})"


COLLAPSED_PUNCHES = _collapse_punches_sql(f"data_source = 'MSSQL' OR {_IS_CLEAN}")
PUNCHES_WITHOUT_LEADING_OUT = _drop_leading_out_sql(COLLAPSED_PUNCHES, "out")
NUMBERED_PUNCHES = _number_punches_sql(
    PUNCHES_WITHOUT_LEADING_OUT, "MSSQL", "in", "out"
)
LOCAL_SESSIONS = _pair_punches_sql(NUMBERED_PUNCHES)
LOCAL_SESSION_HOURS = f"SELECT *, {hours_between_sql('check_in', 'check_out')} AS worked_hours FROM ({LOCAL_SESSIONS})"
UTC_SESSIONS = _to_utc_sql(LOCAL_SESSIONS)

STAGED_SESSIONS = f"""
SELECT punch_id, person_id, check_in, check_out, worked_hours, facility FROM ({_to_utc_sql(LOCAL_SESSION_HOURS)})"""

FILE_SESSIONS = _to_utc_sql(
    _pair_punches_sql(
        _number_punches_sql(
            _drop_leading_out_sql(_collapse_punches_sql("true"), "main door Out"),
            "MSACCESS",
            "main door In",
            "main door Out",
        )
    )
)

PUNCH_OUTCOMES = f"""
WITH collapsed AS ({COLLAPSED_PUNCHES}), numbered AS ({NUMBERED_PUNCHES})
SELECT p.id AS punch_id,
       CASE WHEN p.person_id IS NULL OR p.log_date_time IS NULL THEN 'incomplete'
            WHEN hour(p.log_date_time) < 5 THEN 'outside_hours'
            WHEN coalesce(p.direction, '') NOT IN ('in', 'out') THEN 'other_direction'
            WHEN p.id NOT IN (SELECT id FROM collapsed) THEN 'repeated'
            WHEN own.id IS NULL THEN 'leading_out'
            WHEN partner.id IS NOT NULL THEN 'paired'
            WHEN own.is_in THEN 'open_in'
            ELSE 'spare_out' END AS outcome,
       own.session_no, partner.id AS partner_id
FROM ({DATABASE_PUNCHES}) p
LEFT JOIN numbered own ON own.id = p.id
LEFT JOIN numbered partner ON partner.person_id = own.person_id AND partner.punch_date = own.punch_date
                          AND partner.session_no = own.session_no AND partner.is_in <> own.is_in"""

EMPLOYEE_SESSIONS = f"""
SELECT punch_id, employee_id, check_in, check_out, worked_hours, facility
FROM ({STAGED_SESSIONS}) JOIN ({MAP_FROM_DIRECTORY}) USING (person_id)"""

DAILY_HOURS = f"""
SELECT employee_id, check_in::DATE AS work_date, count(*) AS session_count,
       count(*) - count(check_out) AS open_sessions,
       sum(epoch_us(check_out) - epoch_us(check_in)) / 3.6e9 AS total_hours,
       min(check_in) AS first_in, max(check_out) AS last_out
FROM ({EMPLOYEE_SESSIONS}) GROUP BY ALL"""

_PUNCHES_BEFORE_CUTOFF = """
SELECT * FROM punches
WHERE (id >= (SELECT min(id) FROM punches WHERE log_date_time >= TIMESTAMP '2024-01-24 12:00:00')) IS NOT TRUE"""

SESSION_CHANGES = f"""
WITH stored AS ({over(STAGED_SESSIONS, punches=_PUNCHES_BEFORE_CUTOFF)}), fresh AS ({STAGED_SESSIONS})
SELECT 'insert' AS change_type, * FROM fresh ANTI JOIN stored USING (punch_id)
UNION ALL SELECT 'delete', * FROM stored ANTI JOIN fresh USING (punch_id)
UNION ALL SELECT 'update', f.* FROM fresh f
JOIN stored s ON f.punch_id = s.punch_id AND f.check_out IS DISTINCT FROM s.check_out"""
