WITH used AS (
    SELECT id AS employee, unnest(['department_id', 'job_id']) AS column_name,
           unnest(['departments', 'jobs']) AS lookup, unnest([department_id, job_id]) AS missing_id
    FROM silver_hired_employees
)
SELECT column_name, missing_id, count(*) AS row_count, count(DISTINCT employee) AS employees,
       (SELECT min(process_date) FROM lookup_survivors WHERE feed = lookup AND id = missing_id) AS in_bronze_since
FROM used
WHERE missing_id IS NOT NULL AND NOT EXISTS (FROM silver_lookups WHERE feed = lookup AND id = missing_id)
GROUP BY column_name, lookup, missing_id
