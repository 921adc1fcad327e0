WITH faulty AS (
    SELECT process_date FROM typed_hires GROUP BY process_date
    ORDER BY count(*) FILTER (department_id IS NULL) DESC, process_date DESC LIMIT 1
),
marked AS (
    SELECT *, EXISTS (
        FROM typed_hires bad
        WHERE bad.process_date = (FROM faulty) AND bad.id = stored.id
          AND bad.name IS NOT DISTINCT FROM stored.name AND bad.datetime IS NOT DISTINCT FROM stored.datetime
          AND bad.department_id IS NOT DISTINCT FROM stored.department_id
          AND bad.job_id IS NOT DISTINCT FROM stored.job_id
    ) AS tainted
    FROM silver_hired_employees stored
),
previous AS (
    SELECT * EXCLUDE (process_date) FROM batch_survivors WHERE process_date < (FROM faulty)
    QUALIFY process_date = max(process_date) OVER (PARTITION BY id)
)
SELECT * EXCLUDE (tainted) FROM marked WHERE NOT tainted
UNION ALL
SELECT previous.* FROM marked JOIN previous USING (id) WHERE tainted
