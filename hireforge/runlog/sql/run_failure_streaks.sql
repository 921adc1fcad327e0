WITH neighbours AS (
    SELECT *, row_number() OVER in_order AS place, NOT lag(failed, 1, false) OVER in_order AS opens,
           lead(if(failed, NULL, end_date)) OVER in_order AS next_success_end
    FROM runs
    WINDOW in_order AS (PARTITION BY task_name ORDER BY start_date, end_date, failed DESC)
),
numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY task_name ORDER BY place))::INT AS streak_no
    FROM neighbours WHERE failed
)
SELECT task_name, streak_no, count(*) AS failures, min(start_date) AS began_at, max(next_success_end) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(began_at)) / 1e6 AS outage_seconds
FROM numbered GROUP BY task_name, streak_no
