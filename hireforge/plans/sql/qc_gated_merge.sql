WITH judged AS (
    SELECT process_date, count(*) AS row_count,
           count(*) FILTER (
               id IS NOT NULL AND as_id(id) IS NULL
               OR department_id IS NOT NULL AND as_id(department_id) IS NULL
               OR job_id IS NOT NULL AND as_id(job_id) IS NULL
           ) AS damaged_rows,
           damaged_rows * 100 <= row_count * 5 AS accepted
    FROM bronze_hired_employees GROUP BY process_date
),
merged AS (SELECT id, process_date FROM batch_survivors JOIN judged USING (process_date) WHERE accepted)
SELECT *, (
    SELECT count(DISTINCT id) + count(*) FILTER (id IS NULL) FROM merged
    WHERE merged.process_date <= judged.process_date
) AS silver_rows
FROM judged
