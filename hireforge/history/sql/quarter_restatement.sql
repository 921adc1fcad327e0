WITH candidates AS (
    SELECT *, unnest([true, false]) AS closing
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS number FROM batch_survivors WHERE id IS NOT NULL)
),
states AS (
    SELECT id, department_id, as_date(datetime) AS hire_date, number, closing FROM candidates
    WHERE NOT closing OR process_date < TIMESTAMP '2021-01-01' + to_months(3 * number)
    QUALIFY process_date = max(process_date) OVER (PARTITION BY id, number, closing)
),
members AS (
    SELECT department_id, number, bool_or(closing) AS was_in, bool_or(NOT closing) AS is_in
    FROM states WHERE year(hire_date) = 2021 AND quarter(hire_date) = number
    GROUP BY department_id, number, id
)
SELECT department_id, number AS quarter, count(*) FILTER (was_in) AS at_close, count(*) FILTER (is_in) AS latest,
       count(*) FILTER (NOT was_in) AS added, count(*) FILTER (NOT is_in) AS removed
FROM members GROUP BY department_id, number
