WITH judged AS (
    SELECT CASE
        WHEN hire_date IS NULL THEN 'no_date'
        WHEN year(hire_date) <> 2021 THEN 'other_year'
        WHEN job_id IS NULL THEN 'null_job'
        WHEN NOT EXISTS (FROM silver_jobs WHERE silver_jobs.id = job_id) THEN 'unknown_job'
        WHEN department_id IS NULL THEN 'null_department'
        WHEN NOT EXISTS (FROM silver_departments WHERE silver_departments.id = department_id) THEN 'unknown_department'
        ELSE 'counted'
    END AS outcome
    FROM dated_hires
),
outcomes AS (
    SELECT unnest(['no_date', 'other_year', 'null_job', 'unknown_job', 'null_department', 'unknown_department',
                   'counted']) AS outcome
)
SELECT outcomes.outcome, count(judged.outcome) AS silver_rows,
       if(outcomes.outcome = 'counted', (SELECT count(*) FROM named_hires WHERE year(hire_date) = 2021), 0)
           AS mart_hires
FROM outcomes LEFT JOIN judged ON judged.outcome = outcomes.outcome
GROUP BY 1
