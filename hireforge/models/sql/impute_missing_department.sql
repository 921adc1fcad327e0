WITH hires AS (
    SELECT id, job_id, department_id,
           CASE WHEN department_id IS NULL THEN 'missing' WHEN id % 5 = 0 THEN 'holdout' END AS role
    FROM silver_hired_employees WHERE job_id IS NOT NULL
),
-- The row with a null job_id is the favourite over all jobs.
favourites AS (
    SELECT job_id, department_id, (n + 1) / (sum(n) OVER (PARTITION BY job_id) + 2) AS confidence
    FROM (
        SELECT job_id, department_id, count(*) AS n FROM hires WHERE role IS NULL
        GROUP BY GROUPING SETS ((job_id, department_id), (department_id))
    )
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY n DESC, department_id) = 1
)
SELECT hires.*,
       coalesce(favourites.department_id, (SELECT department_id FROM favourites WHERE job_id IS NULL))
           AS predicted_department_id,
       coalesce(confidence, (SELECT confidence FROM favourites WHERE job_id IS NULL)) AS confidence
FROM hires LEFT JOIN favourites USING (job_id)
WHERE role IS NOT NULL
