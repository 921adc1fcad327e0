SELECT 'hired_employees' AS feed, id, count(*) AS row_count,
       count(DISTINCT (name, datetime, department_id, job_id)) AS versions
FROM silver_hired_employees GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT feed, id, count(*), count(DISTINCT (id, label)) FROM silver_lookups GROUP BY feed, id HAVING count(*) > 1
