WITH fixes AS (
    SELECT id, name, datetime, department_id, job_id FROM hire_corrections
    QUALIFY row_number() OVER (
        PARTITION BY id, CASE WHEN id IS NULL THEN process_date END
        ORDER BY process_date DESC, name DESC NULLS LAST, datetime DESC NULLS LAST,
                 department_id DESC NULLS LAST, job_id DESC NULLS LAST
    ) = 1
)
SELECT fixes.* FROM fixes LEFT JOIN silver_hired_employees USING (id)
UNION ALL
SELECT * FROM silver_hired_employees ANTI JOIN fixes USING (id)
