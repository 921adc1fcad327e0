WITH judged AS (
    SELECT *,
           id IS NULL OR row_number() OVER (
               PARTITION BY id
               ORDER BY name DESC NULLS LAST, datetime DESC NULLS LAST,
                        department_id DESC NULLS LAST, job_id DESC NULLS LAST
           ) = 1 AS kept
    FROM silver_hired_employees
)
SELECT * EXCLUDE (kept), 1::BIGINT AS copies, kept FROM judged WHERE kept
UNION ALL
SELECT * EXCLUDE (kept), count(*), kept FROM judged WHERE NOT kept GROUP BY ALL
