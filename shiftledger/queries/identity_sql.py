"""DuckDB reference SQL for the identity queries."""

MAP_FROM_PUNCHES = """
SELECT DISTINCT person_id, e.id AS employee_id, 'MSACCESS' AS data_source, emp_id AS emp_code
FROM punches p JOIN employees e ON upper(replace(p.emp_code, ' ', '')) = upper(replace(emp_id, ' ', ''))
WHERE active AND p.emp_code <> ''"""

MAP_FROM_DIRECTORY = """
SELECT DISTINCT emp_seq_id AS person_id, id AS employee_id, 'MSSQL' AS data_source, emp_id AS emp_code
FROM device_users JOIN employees ON upper(replace(emp_name, ' ', '')) = upper(replace(emp_id, ' ', ''))
WHERE active AND emp_name <> ''"""

MAP_WITH_DIRECTORY_REBUILT = f"""
SELECT * FROM id_map WHERE data_source IS DISTINCT FROM 'MSSQL' UNION ALL BY NAME ({MAP_FROM_DIRECTORY})"""

MAP_CHANGES = f"""
SELECT person_id, employee_id, data_source, emp_code,
       count(*) FILTER (map = 'old') AS old_rows, count(*) FILTER (map = 'new') AS new_rows,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'kept' END AS outcome
FROM (
    SELECT *, 'old' AS map FROM id_map
    UNION ALL SELECT *, 'new' FROM id_map WHERE coalesce(data_source, '') NOT IN ('MSSQL', 'MSACCESS')
    UNION ALL SELECT *, 'new' FROM ({MAP_FROM_PUNCHES})
    UNION ALL SELECT *, 'new' FROM ({MAP_FROM_DIRECTORY})
) GROUP BY person_id, employee_id, data_source, emp_code"""

RESOLVED_PUNCHES = """
SELECT id, person_id, employee_id, log_date_time, direction FROM punches JOIN id_map USING (person_id)"""

EMPLOYEE_FACILITIES = """
SELECT e.id AS employee_id,
       CASE WHEN sources IS NULL THEN NULL
            WHEN list_has_all(sources, ['MSACCESS', 'MSSQL']) THEN 'Site A,Site B'
            WHEN list_contains(sources, 'MSACCESS') THEN 'Site A'
            WHEN list_contains(sources, 'MSSQL') THEN 'Site B'
            ELSE '' END AS facilities
FROM employees e
LEFT JOIN (SELECT employee_id AS id, list(data_source) AS sources FROM id_map GROUP BY ALL) USING (id)"""

UNMAPPED_PERSONS = """
SELECT person_id, data_source, count(*) AS punch_count, count(DISTINCT log_date_time::DATE) AS active_days,
       min(log_date_time) AS first_punch, max(log_date_time) AS last_punch
FROM punches p
WHERE person_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM id_map m WHERE m.person_id = p.person_id AND employee_id IS NOT NULL)
GROUP BY person_id, data_source"""

IDENTITY_CONFLICTS = """
SELECT a.person_id, list_sort(list(DISTINCT a.employee_id)) AS employee_ids,
       bool_or(a.data_source IS NOT DISTINCT FROM b.data_source) AS within_source,
       (SELECT count(*) FROM punches p WHERE p.person_id = a.person_id) AS punch_count
FROM id_map a JOIN id_map b ON a.person_id = b.person_id AND a.employee_id <> b.employee_id
GROUP BY a.person_id"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT person_id, employee_id FROM id_map WHERE person_id IS NOT NULL AND employee_id IS NOT NULL
), reach(employee_id, other) AS (
    SELECT employee_id, employee_id FROM links
    UNION
    SELECT r.employee_id, b.employee_id
    FROM reach r JOIN links a ON a.employee_id = r.other JOIN links b ON b.person_id = a.person_id
), members AS (
    SELECT employee_id, min(other) AS cluster_id FROM reach GROUP BY employee_id
)
SELECT * FROM members JOIN (
    SELECT cluster_id, count(DISTINCT employee_id) AS cluster_employees, count(DISTINCT person_id) AS cluster_persons
    FROM members JOIN links USING (employee_id) GROUP BY cluster_id
) USING (cluster_id)"""

# DuckDB's levenshtein() counts bytes rather than characters, so it is only used to prefilter candidates.
CODE_SUGGESTIONS = """
WITH staff AS (
    SELECT id AS employee_id, emp_id, upper(replace(emp_id, ' ', '')) AS code FROM employees WHERE active AND code <> ''
), unmatched AS (
    SELECT DISTINCT emp_seq_id AS person_id, upper(replace(emp_name, ' ', '')) AS typed_code FROM device_users
    WHERE emp_seq_id IS NOT NULL AND typed_code <> '' AND typed_code NOT IN (SELECT code FROM staff)
), near AS MATERIALIZED (
    SELECT * FROM unmatched JOIN staff ON abs(length(typed_code) - length(code)) <= 1
    WHERE levenshtein(typed_code, code) <= 4
)
SELECT person_id, typed_code, employee_id, emp_id, count(*) OVER (PARTITION BY person_id, typed_code) AS candidates
FROM near
WHERE list_bool_or([
    left(typed_code, i) = left(code, i) AND (
        substr(typed_code, i + 2) IN (substr(code, i + 1), substr(code, i + 2))
        OR substr(typed_code, i + 1) = substr(code, i + 2)
    ) FOR i IN generate_series(0, length(typed_code))
])"""

DEPARTED_BADGES = """
WITH departed AS (SELECT id FROM employees WHERE NOT active), badges AS (
    SELECT DISTINCT person_id AS person, data_source AS source FROM id_map
    WHERE employee_id IN (FROM departed) AND person_id IS NOT NULL AND data_source IS NOT NULL
)
SELECT person AS person_id, source AS data_source,
       CASE WHEN EXISTS (FROM id_map WHERE person_id = person AND data_source = source
                         AND employee_id NOT IN (FROM departed)) THEN 'shared'
            WHEN EXISTS (FROM punches WHERE person_id = person AND data_source = source
                         AND log_date_time >= '2024-01-01') THEN 'recent'
            ELSE 'erased' END AS outcome,
       (SELECT count(*) FROM punches WHERE person_id = person AND data_source = source) AS punch_rows,
       (SELECT count(*) FROM id_map WHERE person_id = person AND data_source = source) AS map_rows,
       (SELECT count(*) FROM device_users WHERE emp_seq_id = person AND source = 'MSSQL') AS directory_rows
FROM badges"""
