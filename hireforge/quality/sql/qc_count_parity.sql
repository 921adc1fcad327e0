SELECT feed, bronze_keys, silver_rows, bronze_keys = silver_rows AS passed, bronze_cast_keys, silver_keys,
       silver_null_rows
FROM (
    SELECT feed,
           (SELECT count(DISTINCT [raw_id]) FROM bronze_ids WHERE feed = feeds.feed) AS bronze_keys,
           (SELECT count(DISTINCT id) FROM bronze_ids WHERE feed = feeds.feed) AS bronze_cast_keys,
           (SELECT count(*) FROM silver_ids WHERE feed = feeds.feed) AS silver_rows,
           (SELECT count(DISTINCT id) FROM silver_ids WHERE feed = feeds.feed) AS silver_keys,
           (SELECT count(*) FROM silver_ids WHERE feed = feeds.feed AND id IS NULL) AS silver_null_rows
    FROM feeds
)
