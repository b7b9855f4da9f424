"""DuckDB reference SQL for the streaming query results after all input has been processed."""

from shiftledger.queries.audits_sql import DOOR_PUNCHES
from shiftledger.queries.common_sql import DOOR_SIDE, UTC_OFFSET
from shiftledger.queries.ledger_sql import DAILY_SUMMARY

READER_EVENTS = """
SELECT DISTINCT data_source, facility, person_id, log_date_time, direction
FROM punches WHERE person_id IS NOT NULL AND log_date_time IS NOT NULL"""

DOOR_TRAFFIC = f"""
SELECT facility, time_bucket(INTERVAL 15 MINUTE, log_date_time) AS window_start, count(*) FILTER (side = 'IN') AS ins,
       count(*) FILTER (side = 'OUT') AS outs, count(*) FILTER (side = 'other') AS other_punches
FROM (SELECT *, {DOOR_SIDE} AS side FROM punches WHERE log_date_time IS NOT NULL) GROUP BY ALL"""

ROLL_CALL = f"""
SELECT data_source, person_id, id AS punch_id, log_date_time, facility, side = 'IN' AS on_site FROM ({DOOR_PUNCHES})
QUALIFY row_number() OVER (PARTITION BY data_source, person_id ORDER BY log_date_time DESC, id DESC) = 1"""

CHECKOUT_ALERTS = f"""
WITH passages AS (SELECT *, log_date_time + INTERVAL 16 HOUR AS deadline FROM ({DOOR_PUNCHES}))
SELECT i.id AS punch_id, i.person_id, i.facility, i.log_date_time, i.deadline
FROM passages i ASOF LEFT JOIN (SELECT * FROM passages WHERE side = 'OUT') o
  ON o.person_id = i.person_id AND o.data_source = i.data_source AND i.log_date_time <= o.log_date_time
WHERE i.side = 'IN' AND (o.log_date_time <= i.deadline) IS NOT TRUE
  AND i.deadline < (SELECT max(log_date_time) FROM passages)"""

DAILY_TOTALS = f"SELECT employee_id, work_date, row_count, total_hours, first_in, last_out FROM ({DAILY_SUMMARY})"

PUNCHES_DURING_LEAVE = f"""
SELECT DISTINCT p.id AS punch_id, l.id AS leave_id, employee_id, log_date_time, facility
FROM punches p JOIN id_map USING (person_id, data_source) JOIN leaves l USING (employee_id)
WHERE leave_state = 'validate' AND log_date_time - {UTC_OFFSET} >= date_from AND log_date_time - {UTC_OFFSET} < date_to"""
