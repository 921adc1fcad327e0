WITH compared AS (
    SELECT id, count(stored.id) AS silver_rows, process_date, concat_ws(',',
        if(bool_or(stored.name IS DISTINCT FROM expected.name), 'name', NULL),
        if(bool_or(stored.datetime IS DISTINCT FROM expected.datetime), 'datetime', NULL),
        if(bool_or(stored.department_id IS DISTINCT FROM expected.department_id), 'department_id', NULL),
        if(bool_or(stored.job_id IS DISTINCT FROM expected.job_id), 'job_id', NULL)
    ) AS differing
    FROM replayed_hires expected FULL JOIN silver_hired_employees stored USING (id)
    WHERE id IS NOT NULL
    GROUP BY 1, 3
)
SELECT id,
       CASE WHEN silver_rows = 0 THEN 'missing' WHEN process_date IS NULL THEN 'extra' ELSE 'different' END AS finding,
       silver_rows, process_date, if(finding = 'different', differing, NULL) AS differing_columns
FROM compared
WHERE finding <> 'different' OR differing <> ''
