WITH batches AS (
    SELECT feed, process_date, count(*) AS row_count,
           count(DISTINCT id) FILTER (process_date = last_seen) AS last_seen_ids,
           lead(process_date, 1, 'infinity') OVER (PARTITION BY feed ORDER BY process_date) AS next_batch
    FROM (SELECT *, max(process_date) OVER (PARTITION BY feed, id) AS last_seen FROM bronze_ids)
    GROUP BY feed, process_date
)
SELECT feed, process_date,
       CASE
           WHEN bool_or(start_date < next_batch) THEN 'merged'
           WHEN bool_or(start_date > process_date) THEN 'skipped'
           ELSE 'pending'
       END AS state,
       min(start_date) FILTER (start_date < next_batch) AS merged_at, row_count, last_seen_ids
FROM batches
LEFT JOIN run_log ON status = 'Success' AND task_name = 'merge_' || feed AND start_date >= process_date
GROUP BY feed, process_date, row_count, last_seen_ids
