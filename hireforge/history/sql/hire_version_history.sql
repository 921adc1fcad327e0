WITH starts AS (
    SELECT * FROM batch_survivors WHERE id IS NOT NULL
    QUALIFY (name, datetime, department_id, job_id)
        IS DISTINCT FROM lag((name, datetime, department_id, job_id)) OVER (PARTITION BY id ORDER BY process_date)
)
SELECT id, (row_number() OVER versions)::INT AS version_no, name, datetime, department_id, job_id,
       process_date AS valid_from, lead(process_date) OVER versions AS valid_to,
       lead(process_date) OVER versions IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY id ORDER BY process_date)
