WITH counts AS (
    SELECT process_date, column_name, value, count(*)::HUGEINT AS n
    FROM (
        SELECT process_date, unnest(['department_id', 'job_id']) AS column_name,
               unnest([department_id, job_id]) AS value
        FROM typed_hires
    )
    GROUP BY process_date, column_name, value
),
pairs AS (
    SELECT process_date, count(*) AS row_count,
           lag(process_date) OVER in_order AS prior_batch, lag(count(*)) OVER in_order AS prior_rows
    FROM typed_hires GROUP BY process_date
    WINDOW in_order AS (ORDER BY process_date)
),
moves AS (
    SELECT pairs.*, column_name, sum(if(counts.process_date = prior_batch, -n * row_count, n * prior_rows)) AS move
    FROM pairs JOIN counts ON counts.process_date BETWEEN prior_batch AND pairs.process_date
    GROUP BY pairs.process_date, row_count, prior_batch, prior_rows, column_name, value
)
SELECT process_date, column_name, prior_batch, row_count, sum(abs(move)) / (2 * row_count * prior_rows) AS shift
FROM moves GROUP BY process_date, column_name, prior_batch, row_count, prior_rows
