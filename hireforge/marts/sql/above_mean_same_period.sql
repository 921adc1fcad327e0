SELECT * FROM (
    SELECT silver_departments.id, department, count(*) AS hired,
           (SELECT avg(size) FROM department_sizes WHERE hire_year = 2021) AS mean_hires
    FROM dated_hires JOIN silver_departments ON silver_departments.id = department_id
    WHERE job_id IS NOT NULL AND year(hire_date) = 2021
    GROUP BY 1, 2
)
WHERE hired > mean_hires
