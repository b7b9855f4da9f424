"""DuckDB reference SQL for the load queries."""

from shiftledger.queries.common_sql import over
from shiftledger.queries.exports_sql import (
    ANY_FILE_ACCEPTED,
    VALID_LINE_PUNCHES,
    STAGING_AFTER_UPLOAD,
)
from shiftledger.queries.hours_sql import LEDGER_AFTER_PENDING_RECALCULATION
from shiftledger.queries.identity_sql import (
    MAP_FROM_PUNCHES,
    MAP_WITH_DIRECTORY_REBUILT,
)
from shiftledger.queries.ledger_sql import PURGED_BY_MONTH_NUMBER, PURGED_BY_YEAR_MONTH
from shiftledger.queries.sessions_sql import (
    DATABASE_PUNCHES,
    EMPLOYEE_SESSIONS,
    FILE_SESSIONS,
    STAGED_SESSIONS,
)


def _session_outcomes_sql(sessions_sql: str) -> str:
    return f"""
    SELECT s.* EXCLUDE (person_id), m.employee_id,
           CASE WHEN m.employee_id IS NULL THEN 'missing_key'
                WHEN check_out IS NULL THEN 'accepted'
                WHEN row_number() OVER (PARTITION BY m.employee_id, check_in, check_out ORDER BY punch_id) > 1
                  OR EXISTS (SELECT 1 FROM ledger l WHERE l.employee_id = m.employee_id
                             AND l.check_in = s.check_in AND l.check_out = s.check_out) THEN 'duplicate'
                ELSE 'accepted' END AS outcome
    FROM ({sessions_sql}) s JOIN id_map m ON m.person_id = s.person_id"""


def _ledger_after_load_sql(sessions_sql: str) -> str:
    return f"""
    SELECT * FROM ledger
    UNION ALL BY NAME SELECT * EXCLUDE (punch_id, outcome) FROM ({_session_outcomes_sql(sessions_sql)}) WHERE outcome = 'accepted'"""


def _ledger_after_purge_sql(purge_condition: str) -> str:
    return f"SELECT * FROM ledger WHERE NOT ({purge_condition})"


def _annotate_punches_sql(sessions_sql: str, source_condition: str) -> str:
    return f"""
    SELECT p.* REPLACE (CASE WHEN {source_condition} THEN reason ELSE errors_desc END AS errors_desc)
    FROM punches p LEFT JOIN (
        SELECT punch_id, min(outcome) AS reason FROM ({_session_outcomes_sql(sessions_sql)}) WHERE outcome <> 'accepted' GROUP BY punch_id
    ) ON punch_id = id"""


SESSION_OUTCOMES = f"SELECT punch_id, employee_id, outcome FROM ({_session_outcomes_sql(STAGED_SESSIONS)})"
ANNOTATED_PUNCHES = _annotate_punches_sql(STAGED_SESSIONS, "data_source = 'MSSQL'")

_ID_MAP_AFTER_UPLOAD = over(
    f"""
    SELECT * FROM id_map WHERE data_source IS DISTINCT FROM 'MSACCESS' OR NOT {ANY_FILE_ACCEPTED}
    UNION ALL BY NAME SELECT * FROM ({MAP_FROM_PUNCHES}) WHERE {ANY_FILE_ACCEPTED}""",
    punches=STAGING_AFTER_UPLOAD,
)
_TABLES_AFTER_UPLOAD = {"punches": STAGING_AFTER_UPLOAD, "id_map": _ID_MAP_AFTER_UPLOAD}
_TABLES_BEFORE_STAGED_SESSIONS = {
    "id_map": MAP_WITH_DIRECTORY_REBUILT,
    "ledger": _ledger_after_purge_sql(PURGED_BY_MONTH_NUMBER),
}

LEDGER_AFTER_FILE_LOAD = over(
    _ledger_after_load_sql(
        f"SELECT * FROM ({FILE_SESSIONS}) WHERE {ANY_FILE_ACCEPTED}"
    ),
    **_TABLES_AFTER_UPLOAD,
)
LEDGER_AFTER_STAGED_LOAD = over(
    _ledger_after_load_sql(STAGED_SESSIONS), **_TABLES_BEFORE_STAGED_SESSIONS
)

_STAGING_AFTER_INGESTION = f"""
SELECT * FROM punches WHERE data_source IS DISTINCT FROM 'MSACCESS'
UNION ALL BY NAME
SELECT *, (SELECT coalesce(max(id), 0) FROM punches) + row_number() OVER (ORDER BY file_name, line_no) AS id
FROM ({VALID_LINE_PUNCHES})"""
_ID_MAP_AFTER_INGESTION = f"""
SELECT * FROM id_map WHERE data_source IS DISTINCT FROM 'MSACCESS'
UNION ALL BY NAME SELECT * FROM ({MAP_FROM_PUNCHES})"""
LEDGER_AFTER_INGESTION = over(
    over(_ledger_after_load_sql(FILE_SESSIONS), id_map=_ID_MAP_AFTER_INGESTION),
    punches=_STAGING_AFTER_INGESTION,
)

ERRORS_AFTER_STAGED_LOAD = f"""
SELECT id AS punch_id, person_id, data_source, errors_desc
FROM ({over(ANNOTATED_PUNCHES, **_TABLES_BEFORE_STAGED_SESSIONS)}) WHERE errors_desc IS NOT NULL"""

LEDGER_AFTER_SAFE_RELOAD = over(
    f"""
    SELECT * FROM ledger
    UNION ALL BY NAME
    SELECT * EXCLUDE (punch_id) FROM ({EMPLOYEE_SESSIONS}) s
    WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.employee_id = s.employee_id AND l.check_in = s.check_in
                      AND l.check_out IS NOT DISTINCT FROM s.check_out)
    QUALIFY row_number() OVER (PARTITION BY employee_id, check_in, check_out ORDER BY punch_id) = 1""",
    punches=DATABASE_PUNCHES,
    ledger=_ledger_after_purge_sql(PURGED_BY_YEAR_MONTH),
)

_TABLES_AFTER_FILE_LOAD = {
    "punches": over(
        _annotate_punches_sql(FILE_SESSIONS, "file_name IS NOT NULL"),
        **_TABLES_AFTER_UPLOAD,
    ),
    "id_map": _ID_MAP_AFTER_UPLOAD,
    "ledger": LEDGER_AFTER_FILE_LOAD,
}
LEDGER_AFTER_NIGHTLY_RUN = over(
    LEDGER_AFTER_PENDING_RECALCULATION,
    ledger=over(LEDGER_AFTER_STAGED_LOAD, **_TABLES_AFTER_FILE_LOAD),
)

NIGHTLY_CHANGES = f"""
WITH fresh AS MATERIALIZED ({LEDGER_AFTER_NIGHTLY_RUN}), matched AS MATERIALIZED (
    SELECT fresh.* REPLACE (coalesce(fresh.id, removed_id) AS id) FROM fresh LEFT JOIN (
        SELECT employee_id, check_in, check_out, min(id) AS removed_id
        FROM ledger ANTI JOIN fresh USING (id) GROUP BY ALL
    ) USING (employee_id, check_in, check_out)
)
SELECT 'insert' AS change_type, * FROM matched WHERE id IS NULL
UNION ALL SELECT 'delete', * FROM ledger ANTI JOIN matched USING (id)
UNION ALL SELECT 'update', n.* FROM matched n JOIN ledger o USING (id)
WHERE (n.remarks, n.description, n.facility, round(n.worked_hours * 3.6e9))
      IS DISTINCT FROM (o.remarks, o.description, o.facility, round(o.worked_hours * 3.6e9))"""
