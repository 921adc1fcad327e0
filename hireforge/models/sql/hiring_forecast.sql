-- With one level per quarter, the common slope is that of the counts centred within their quarter.
WITH counts AS (
    SELECT department_id, step, ((step - 1) % 4 + 1)::INT AS quarter,
           count(*) FILTER (step = 4 * (year(hire_date) - 2020) + quarter(hire_date)) AS hires
    FROM (
        SELECT department_id, hire_date, unnest(range(1, 9)) AS step FROM dated_hires
        WHERE department_id IS NOT NULL AND job_id IS NOT NULL AND year(hire_date) IN (2020, 2021)
    )
    GROUP BY department_id, step
),
levels AS (SELECT department_id, quarter, avg(step) AS mean_step, avg(hires) AS mean_hires FROM counts GROUP BY 1, 2),
slopes AS (
    SELECT department_id, sum(hires)::BIGINT AS training_hires,
           sum((step - mean_step) * (hires - mean_hires)) / sum((step - mean_step) ^ 2) AS slope
    FROM counts JOIN levels USING (department_id, quarter) GROUP BY department_id
)
SELECT department_id, quarter, training_hires, slope,
       greatest(mean_hires + slope * (quarter + 8 - mean_step), 0) AS forecast
FROM levels JOIN slopes USING (department_id)
