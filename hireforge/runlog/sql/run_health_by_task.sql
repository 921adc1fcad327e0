SELECT task_name, date_trunc('month', start_date)::DATE AS month, count(*) AS runs,
       count(*) FILTER (failed) AS failures,
       sum(if(failed, 0, source_count))::BIGINT AS rows_read, sum(if(failed, 0, target_count))::BIGINT AS rows_written,
       median(seconds) FILTER (NOT failed AND seconds >= 0) AS median_seconds,
       max(seconds) FILTER (NOT failed AND seconds >= 0) AS max_seconds
FROM runs GROUP BY 1, 2
