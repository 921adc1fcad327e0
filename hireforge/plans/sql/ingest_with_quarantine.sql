SELECT * FROM (
    SELECT file_name, landed_at, line_no, line, len(fields)::INT AS field_count,
           CASE
               WHEN len(fields) <> 5 THEN 'field_count'
               WHEN fields = ['id', 'name', 'datetime', 'department_id', 'job_id'] THEN 'header'
               WHEN as_id(first_field) IS NULL THEN 'bad_id'
           END AS reason
    FROM (SELECT *, fields[1] AS first_field FROM hire_lines)
)
WHERE reason IS NOT NULL
