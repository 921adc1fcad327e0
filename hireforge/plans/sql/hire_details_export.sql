SELECT id, name, hire_date, year(hire_date)::INT AS hire_year, quarter(hire_date)::INT AS quarter,
       department_id,
       (SELECT max(department) FROM silver_departments WHERE silver_departments.id = department_id) AS department,
       job_id, (SELECT max(jobs) FROM silver_jobs WHERE silver_jobs.id = job_id) AS jobs
FROM dated_hires
