WITH uses AS (
    SELECT unnest(['departments', 'jobs']) AS feed, unnest([department_id, job_id]) AS id FROM silver_hired_employees
),
last_listings AS (
    SELECT * FROM lookup_survivors QUALIFY process_date = max(process_date) OVER (PARTITION BY feed, id)
)
SELECT feed, id, label, process_date, count(*) AS hires
FROM last_listings JOIN uses USING (feed, id) ANTI JOIN silver_lookups USING (feed, id)
GROUP BY ALL
