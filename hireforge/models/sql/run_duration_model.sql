WITH fitted AS (
    SELECT task_name, count(*) OVER task >= 3 AND count(DISTINCT source_count) OVER task > 1 AS can_fit,
           if(can_fit, regr_intercept(seconds, source_count) OVER task, NULL) AS base_seconds,
           if(can_fit, regr_slope(seconds, source_count) OVER task, NULL) AS seconds_per_row,
           seconds - base_seconds - seconds_per_row * source_count AS residual
    FROM runs WHERE NOT failed AND seconds >= 0
    WINDOW task AS (PARTITION BY task_name)
)
SELECT task_name, count(*) AS runs, any_value(base_seconds) AS base_seconds,
       any_value(seconds_per_row) AS seconds_per_row, any_value(spread) AS rmse,
       sum((residual > 3 * spread + 1)::INT)::BIGINT AS slow_runs
FROM (SELECT *, sqrt(avg(residual ^ 2) OVER (PARTITION BY task_name)) AS spread FROM fitted)
GROUP BY task_name
