SELECT trim(regexp_extract(error_msg, '^[^:\r\n]*'), ' ') AS error_step,
       trim(regexp_replace(regexp_extract(error_msg, '^[^:\r\n]*:([^\r\n]*)', 1), '[0-9]+', '#', 'g'), ' ') AS pattern,
       count(*) AS failures, count(DISTINCT task_name) AS tasks, min(start_date) AS first_seen,
       max(start_date) AS last_seen
FROM runs WHERE failed GROUP BY 1, 2
