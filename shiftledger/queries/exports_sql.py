"""DuckDB reference SQL for the export queries."""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_RECORD_PATTERN = ",".join([_FIELD_PATTERN] * 11)

_SPLIT_LINES = f"""
SELECT *, CASE WHEN line_no <> 1 AND regexp_full_match(line_text, '{_RECORD_PATTERN}') THEN [
    nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    FOR field IN regexp_extract_all(',' || line_text, ',{_FIELD_PATTERN}', 1)
] END AS fields
FROM export_lines"""

VALIDATED_LINES = rf"""
SELECT *, CASE WHEN line_no = 1 THEN 'header'
               WHEN fields IS NULL THEN 'malformed'
               WHEN fields[2] IS NULL THEN 'skipped'
               WHEN person_id IS NULL THEN 'bad_pid'
               WHEN fields[1] IS NOT NULL AND log_date_time IS NULL THEN 'bad_time'
               ELSE 'punch' END AS verdict
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(fields[2], ' *[0-9]{{1,18}} *') THEN fields[2]::BIGINT END AS person_id,
           CASE WHEN regexp_full_match(fields[1], ' *\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d *')
                THEN try_strptime(trim(fields[1], ' '), '%Y-%m-%d %H:%M:%S') END AS log_date_time
    FROM ({_SPLIT_LINES})
)"""

PARSED_LINES = f"""
SELECT file_name, line_no, fields[1] AS punch_time, fields[2] AS pid, fields[3] AS first_name,
       fields[4] AS last_name, fields[5] AS card_number, fields[6] AS device_name, fields[7] AS event_point,
       fields[8] AS verify_type, fields[9] AS io_status, fields[10] AS event_description, fields[11] AS remarks
FROM ({_SPLIT_LINES}) WHERE fields IS NOT NULL"""

FILE_VALIDATION_RESULTS = f"""
SELECT file_name,
       count(*) FILTER (verdict <> 'header') AS data_lines,
       count(*) FILTER (verdict = 'malformed') AS malformed_lines,
       count(*) FILTER (verdict = 'skipped') AS skipped_lines,
       count(*) FILTER (verdict IN ('bad_pid', 'bad_time')) AS bad_value_lines,
       malformed_lines + bad_value_lines = 0 AS accepted
FROM ({VALIDATED_LINES}) GROUP BY file_name"""

INVALID_LINES = f"""
SELECT file_name, line_no, facility, verdict AS reason, line_text
FROM ({VALIDATED_LINES}) WHERE verdict IN ('malformed', 'bad_pid', 'bad_time')"""

VALID_LINE_PUNCHES = f"""
SELECT file_name, line_no, log_date_time, person_id, fields[3] AS emp_code, fields[9] AS direction,
       'MSACCESS' AS data_source, facility
FROM ({VALIDATED_LINES}) WHERE verdict = 'punch'"""

UPLOADED_PUNCHES = f"""
WITH blocks AS (
    SELECT file_name, sum(max(line_no) - min(line_no) + 1) OVER (ORDER BY file_name) - max(line_no) AS shift
    FROM export_lines WHERE file_name IN (SELECT file_name FROM ({FILE_VALIDATION_RESULTS}) WHERE accepted)
    GROUP BY file_name
)
SELECT (line_no + shift)::BIGINT AS id, log_date_time, person_id, emp_code, direction, data_source, facility,
       NULL::VARCHAR AS errors_desc, file_name, line_no
FROM ({VALID_LINE_PUNCHES}) JOIN blocks USING (file_name)"""

ANY_FILE_ACCEPTED = f"EXISTS (SELECT 1 FROM ({FILE_VALIDATION_RESULTS}) WHERE accepted)"

STAGING_AFTER_UPLOAD = f"""
SELECT * FROM punches WHERE data_source IS DISTINCT FROM 'MSACCESS' OR NOT {ANY_FILE_ACCEPTED}
UNION ALL BY NAME
SELECT * REPLACE (id + (SELECT coalesce(max(id), 0) FROM punches) AS id) FROM ({UPLOADED_PUNCHES})"""
