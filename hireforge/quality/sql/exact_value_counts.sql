-- The true number of rows of every value in every column of the bronze hires.
SELECT column_name, value, count(*) AS true_rows
FROM (
    SELECT unnest(['id', 'name', 'datetime', 'department_id', 'job_id']) AS column_name,
           unnest([id, name, datetime, department_id, job_id]) AS value
    FROM bronze_hired_employees
)
GROUP BY column_name, value
