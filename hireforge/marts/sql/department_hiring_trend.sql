SELECT *, (hires - prior_hires) / nullif(prior_hires, 0) AS growth
FROM (
    SELECT department_id, number::INT AS month,
           count(*) FILTER (year(hire_date) = 2021 AND month(hire_date) = number) AS hires,
           count(*) FILTER (year(hire_date) = 2020 AND month(hire_date) = number) AS prior_hires,
           count(*) FILTER (year(hire_date) = 2021 AND month(hire_date) <= number) AS year_to_date
    FROM (
        SELECT department_id, hire_date, unnest(range(1, 13)) AS number
        FROM dated_hires WHERE job_id IS NOT NULL AND year(hire_date) IN (2020, 2021)
    )
    GROUP BY department_id, number
)
