WITH cells AS (
    SELECT department, jobs, hire_date, false AS is_new FROM named_hires
    UNION ALL
    SELECT department, jobs, as_date(datetime), true
    FROM merged_hires hire
    JOIN silver_departments ON silver_departments.id = hire.department_id
    JOIN silver_jobs ON silver_jobs.id = hire.job_id
)
SELECT department, jobs,
       count(*) FILTER (is_new AND quarter(hire_date) = 1) AS Q1,
       count(*) FILTER (is_new AND quarter(hire_date) = 2) AS Q2,
       count(*) FILTER (is_new AND quarter(hire_date) = 3) AS Q3,
       count(*) FILTER (is_new AND quarter(hire_date) = 4) AS Q4,
       CASE WHEN bool_and(is_new) THEN 'insert' WHEN bool_or(is_new) THEN 'update' ELSE 'delete' END AS action
FROM cells
WHERE year(hire_date) = 2021
GROUP BY department, jobs
HAVING list_sort(list(quarter(hire_date)) FILTER (is_new))
    IS DISTINCT FROM list_sort(list(quarter(hire_date)) FILTER (NOT is_new))
