"""DuckDB reference SQL for the ledger queries."""

from shiftledger.queries.common_sql import WORKED_MICROS

PENDING_DAYS = """
SELECT employee_id, check_in::DATE AS work_date, count(*) AS pending_rows, count(*) - count(check_out) AS open_rows,
       count(*) FILTER (check_out::DATE <> check_in::DATE) AS crossing_rows
FROM ledger WHERE worked_hours IS NULL GROUP BY ALL"""

DAYS_IN_RANGE = """
SELECT employee_id, check_in::DATE AS work_date, count(*) AS row_count
FROM ledger WHERE work_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' GROUP BY ALL"""

DAILY_SUMMARY = f"""
SELECT employee_id, check_in::DATE AS work_date, min(check_in) AS first_in, max(check_out) AS last_out,
       sum({WORKED_MICROS}) / 3.6e9 AS total_hours, count(*) AS row_count, count(*) - count(worked_hours) AS pending_rows,
       count(*) FILTER (remarks = 'Invalid entries') > 0 AS invalid
FROM ledger GROUP BY ALL"""

PURGED_BY_MONTH_NUMBER = """(
    facility = 'Site B'
    AND month(check_in) = (SELECT max(month(log_date_time)) FROM punches WHERE data_source = 'MSSQL')
) IS TRUE"""

PURGED_BY_YEAR_MONTH = """(
    facility = 'Site B'
    AND last_day(check_in) = (SELECT last_day(max(log_date_time)) FROM punches WHERE data_source = 'MSSQL')
) IS TRUE"""

MONTH_PURGE_PREVIEW = f"""
SELECT * FROM (
    SELECT id, employee_id, check_in, worked_hours, {PURGED_BY_MONTH_NUMBER} AS by_month_number,
           {PURGED_BY_YEAR_MONTH} AS by_year_month
    FROM ledger
) WHERE by_month_number OR by_year_month"""

MONTH_PURGE_OUTCOMES = (
    f"SELECT *, if({PURGED_BY_YEAR_MONTH}, 'removed', 'kept') AS outcome FROM ledger"
)

REMARKED_ROWS = "SELECT * FROM ledger WHERE regexp_matches(remarks, '[^ ]')"

REDUNDANT_OPEN_ROWS = """
SELECT id, employee_id, check_in,
       CASE WHEN count(check_out) OVER same_start > 0 THEN 'closed_since' ELSE 'repeated' END AS reason,
       first_value(id) OVER (PARTITION BY employee_id, check_in ORDER BY check_out IS NULL, id) AS kept_id
FROM ledger WINDOW same_start AS (PARTITION BY employee_id, check_in)
QUALIFY check_out IS NULL AND id <> kept_id"""
