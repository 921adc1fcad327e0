-- The true values of what the batch sketches estimate.
SELECT process_date, count(*) AS row_count, count(DISTINCT id) AS batch_ids,
       (sum(count(DISTINCT id) FILTER (process_date = first_seen)) OVER (ORDER BY process_date))::BIGINT AS ids_so_far
FROM (SELECT *, min(process_date) OVER (PARTITION BY id) AS first_seen FROM typed_hires)
GROUP BY process_date
