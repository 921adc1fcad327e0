SELECT process_date, count(*) AS rows_before, count(*) FILTER (purged) AS rows_purged,
       count(*) FILTER (NOT purged) AS rows_kept
FROM (
    SELECT process_date,
           id IS NOT NULL AND process_date < max(process_date) OVER (PARTITION BY id)
               AND process_date < max(process_date) OVER () - INTERVAL 365 DAY AS purged
    FROM typed_hires
)
GROUP BY process_date
