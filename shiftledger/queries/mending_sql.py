"""DuckDB reference SQL for the ledger repair queries."""

from shiftledger.queries.audits_sql import (
    OVERLAPPING_ROWS,
    OVERNIGHT_STAYS,
    STORED_HOURS_FAULTS,
)
from shiftledger.queries.common_sql import IS_WORK_ROW, hours_between_sql, over
from shiftledger.queries.hours_sql import (
    INVALID_DAYS,
    LEDGER_AFTER_PENDING_RECALCULATION,
)
from shiftledger.queries.leave_sql import LEAVE_BOOKINGS, LEDGER_WITH_HOLIDAYS
from shiftledger.queries.ledger_sql import REDUNDANT_OPEN_ROWS
from shiftledger.queries.loads_sql import (
    LEDGER_AFTER_NIGHTLY_RUN,
    LEDGER_AFTER_STAGED_LOAD,
)

# Generated ID values are unspecified, so this returns the rows before ID assignment.
LEDGER_BEFORE_ID_ASSIGNMENT = over(
    f"SELECT * FROM ledger UNION ALL BY NAME SELECT * EXCLUDE (leave_id) FROM ({LEAVE_BOOKINGS})",
    ledger=over(LEDGER_WITH_HOLIDAYS, ledger=LEDGER_AFTER_STAGED_LOAD),
)

_FINDINGS = f"""
SELECT id, employee_id, check_in, check_out, finding FROM ledger JOIN (
    SELECT id, fault AS finding FROM ({STORED_HOURS_FAULTS})
    UNION ALL SELECT id, 'overlap' FROM ({OVERLAPPING_ROWS})
    UNION ALL SELECT id, 'redundant_open' FROM ({REDUNDANT_OPEN_ROWS})
) USING (id)"""

# Generated ID values are unspecified here too, so the `id` column is omitted.
NIGHTLY_FINDINGS = f"""
WITH final AS MATERIALIZED (
    SELECT * REPLACE (coalesce(id, (SELECT greatest(max(id), 0) FROM ledger) + row_number() OVER ()) AS id)
    FROM ({LEDGER_AFTER_NIGHTLY_RUN})
)
SELECT if(id IN (SELECT id FROM ledger), id, NULL) AS old_id, employee_id, check_in, check_out, finding,
       CASE WHEN count(*) = 2 THEN 'standing' WHEN bool_or(is_final) THEN 'new'
            WHEN id IN (SELECT id FROM final) THEN 'cleared' ELSE 'deleted' END AS finding_state
FROM (
    SELECT *, false AS is_final FROM ({_FINDINGS})
    UNION ALL SELECT *, true FROM ({over(_FINDINGS, ledger='SELECT * FROM final')})
) GROUP BY id, employee_id, check_in, check_out, finding"""

REPAIRED_LEDGER = f"""
WITH chosen AS (
    SELECT l.id, r.id AS repair_id, repair_action, employee_id, check_in AS old_check_in,
           coalesce(new_check_in, check_in) AS starts, coalesce(new_check_out, check_out) AS ends
    FROM ledger_repairs r JOIN ledger l ON l.id = ledger_id WHERE accepted AND repair_action IN ('remove', 'retime')
    QUALIFY r.id = max(r.id) OVER (PARTITION BY ledger_id)
), undeleted AS (
    SELECT * FROM ledger ANTI JOIN (SELECT id FROM chosen WHERE repair_action = 'remove') USING (id)
), retimed AS (
    SELECT * FROM chosen c WHERE repair_action = 'retime' AND NOT EXISTS (
        SELECT 1 FROM undeleted u
        WHERE u.id <> c.id AND u.employee_id = c.employee_id AND u.check_in = starts AND u.check_out = ends
    ) QUALIFY ends IS NULL OR repair_id = min(repair_id) OVER (PARTITION BY employee_id, starts, ends)
), touched AS (
    SELECT employee_id, old_check_in::DATE AS work_date FROM chosen WHERE repair_action = 'remove'
    UNION SELECT employee_id, unnest([old_check_in, starts])::DATE FROM retimed
), edited AS MATERIALIZED (
    SELECT u.* REPLACE (
        coalesce(starts, check_in) AS check_in, coalesce(ends, check_out) AS check_out,
        if(repair_id IS NULL, worked_hours, {hours_between_sql('starts', 'ends')}) AS worked_hours
    ) FROM undeleted u LEFT JOIN retimed USING (id)
), cleared AS (
    SELECT * FROM touched ANTI JOIN ({over(INVALID_DAYS, ledger='SELECT * FROM edited')}) USING (employee_id, work_date)
)
SELECT e.* REPLACE (if(work_date IS NOT NULL AND remarks = 'Invalid entries', NULL, remarks) AS remarks)
FROM edited e LEFT JOIN cleared c ON c.employee_id = e.employee_id AND work_date = check_in::DATE"""

RESTORED_LEDGER = f"""
WITH recalculated AS MATERIALIZED ({LEDGER_AFTER_PENDING_RECALCULATION})
SELECT *, false AS restored FROM recalculated
UNION ALL
SELECT *, true FROM ledger ANTI JOIN recalculated USING (employee_id, check_in, check_out)
WHERE remarks = 'Invalid entries' AND {IS_WORK_ROW}
QUALIFY check_out IS NULL OR id = min(id) OVER (PARTITION BY employee_id, check_in, check_out)"""

LEDGER_WITH_OVERNIGHT_SESSIONS_CLOSED = f"""
WITH nights AS (
    SELECT employee_id, s.* FROM ({OVERNIGHT_STAYS}) s JOIN id_map USING (person_id)
    QUALIFY row_number() OVER (PARTITION BY employee_id, check_in ORDER BY in_id) = 1
), all_open AS (
    SELECT employee_id, check_in, min(id) AS id FROM ledger GROUP BY ALL HAVING count(check_out) = 0
)
SELECT l.* REPLACE (
    coalesce(n.check_out, l.check_out) AS check_out, coalesce(n.worked_hours, l.worked_hours) AS worked_hours
), out_id
FROM ledger l LEFT JOIN (SELECT * FROM all_open JOIN nights USING (employee_id, check_in)) n USING (id)"""
