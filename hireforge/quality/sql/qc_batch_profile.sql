SELECT *, lag(null_share) OVER (PARTITION BY column_name ORDER BY process_date) AS prior_null_share
FROM (
    SELECT process_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
           count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
           (count(*) - count(value)) / count(*) AS null_share
    FROM (
        SELECT process_date, unnest(['id', 'name', 'datetime', 'department_id', 'job_id']) AS column_name,
               unnest([id, name, datetime, department_id, job_id]) AS value
        FROM bronze_hired_employees
    )
    GROUP BY process_date, column_name
)
