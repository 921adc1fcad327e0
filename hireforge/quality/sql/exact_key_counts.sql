-- The true values of what the approximate count parity estimates.
SELECT feed, count(*) FILTER (layer = 'bronze') AS bronze_rows, count(*) FILTER (layer = 'silver') AS silver_rows,
       count(DISTINCT id) FILTER (layer = 'bronze') AS bronze_keys,
       count(DISTINCT id) FILTER (layer = 'silver') AS silver_keys, count(DISTINCT id) AS either_keys
FROM feeds LEFT JOIN (
    SELECT feed, id, 'bronze' AS layer FROM bronze_ids UNION ALL SELECT feed, id, 'silver' FROM silver_ids
) USING (feed)
GROUP BY feed
