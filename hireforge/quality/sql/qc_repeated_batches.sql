WITH batches AS (
    SELECT process_date, count(*) AS row_count, list_sort(list([id, name, datetime, department_id, job_id])) AS content
    FROM bronze_hired_employees GROUP BY process_date
)
SELECT process_date, row_count, min(process_date) OVER (PARTITION BY content) AS first_ingested
FROM batches
QUALIFY first_ingested < process_date
