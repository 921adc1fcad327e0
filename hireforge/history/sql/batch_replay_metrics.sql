WITH effects AS (
    SELECT process_date, CASE
        WHEN id IS NULL OR row_number() OVER versions = 1 THEN 'inserted'
        WHEN (name, datetime, department_id, job_id)
            IS DISTINCT FROM lag((name, datetime, department_id, job_id)) OVER versions THEN 'changed'
        ELSE 'unchanged'
    END AS effect
    FROM batch_survivors
    WINDOW versions AS (PARTITION BY id ORDER BY process_date)
    UNION ALL
    SELECT process_date, 'read' FROM bronze_hired_employees
)
SELECT *, (sum(inserted) OVER (ORDER BY process_date))::BIGINT AS total_rows
FROM (
    SELECT process_date, count(*) FILTER (effect = 'read') AS source_rows,
           count(*) FILTER (effect = 'inserted') AS inserted, count(*) FILTER (effect = 'changed') AS changed,
           count(*) FILTER (effect = 'unchanged') AS unchanged
    FROM effects GROUP BY process_date
)
