WITH batch AS (
    SELECT feed, id FROM bronze_ids QUALIFY process_date = max(process_date) OVER (PARTITION BY feed)
),
tally AS (
    SELECT feed, 'read' AS what FROM batch
    UNION ALL SELECT feed, 'survivor' FROM (SELECT DISTINCT * FROM batch)
    UNION ALL SELECT feed, 'inserted' FROM (SELECT DISTINCT * FROM batch) ANTI JOIN silver_ids USING (feed, id)
    UNION ALL SELECT feed, 'updated' FROM silver_ids SEMI JOIN batch USING (feed, id)
    UNION ALL SELECT feed, 'kept' FROM silver_ids ANTI JOIN batch USING (feed, id)
)
SELECT feed, count(*) FILTER (what = 'read') AS source_rows,
       count(*) FILTER (what = 'read') - count(*) FILTER (what = 'survivor') AS duplicate_rows,
       count(*) FILTER (what = 'updated') AS updated, count(*) FILTER (what = 'inserted') AS inserted,
       count(*) FILTER (what = 'kept') AS kept, count(*) FILTER (what IN ('updated', 'inserted')) AS affected,
       count(*) FILTER (what IN ('updated', 'inserted', 'kept')) AS target_rows
FROM feeds LEFT JOIN tally USING (feed)
GROUP BY feed
