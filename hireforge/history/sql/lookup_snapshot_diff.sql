WITH lists AS (
    SELECT feed, process_date, lead(process_date) OVER (PARTITION BY feed ORDER BY process_date) AS next_list
    FROM lookup_survivors GROUP BY feed, process_date
),
later AS (SELECT * FROM lookup_survivors WHERE id IS NOT NULL),
earlier AS (
    SELECT feed, id, label, next_list AS process_date FROM later JOIN lists USING (feed, process_date)
    WHERE next_list IS NOT NULL
)
SELECT feed, process_date, id,
       CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       earlier.label AS old_label, later.label AS new_label
FROM earlier FULL JOIN later USING (feed, process_date, id)
WHERE earlier.id IS NULL OR later.id IS NULL OR earlier.label IS DISTINCT FROM later.label
