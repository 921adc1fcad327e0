WITH hires AS (
    SELECT *, as_date(datetime) AS hire_date FROM batch_survivors WHERE process_date < TIMESTAMP '2022-01-01'
    QUALIFY id IS NULL OR process_date = max(process_date) OVER (PARTITION BY id)
),
lookups AS (
    SELECT * FROM lookup_survivors WHERE process_date < TIMESTAMP '2022-01-01'
    QUALIFY process_date = max(process_date) OVER (PARTITION BY feed, id)
)
SELECT departments.label AS department, jobs.label AS jobs,
       count(*) FILTER (quarter(hire_date) = 1) AS Q1, count(*) FILTER (quarter(hire_date) = 2) AS Q2,
       count(*) FILTER (quarter(hire_date) = 3) AS Q3, count(*) FILTER (quarter(hire_date) = 4) AS Q4
FROM hires
JOIN lookups departments ON departments.feed = 'departments' AND departments.id = department_id
JOIN lookups jobs ON jobs.feed = 'jobs' AND jobs.id = job_id
WHERE year(hire_date) = 2021
GROUP BY 1, 2
