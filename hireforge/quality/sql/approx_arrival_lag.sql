SELECT department_id, count(*) AS row_count, min(days) AS min_lag, max(days) AS max_lag,
       list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS p50_lag,
       list(days ORDER BY days)[(90 * count(*) + 99) // 100] AS p90_lag,
       list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS p99_lag
FROM (SELECT department_id, (process_date::DATE - as_date(datetime))::INT AS days FROM typed_hires)
WHERE days IS NOT NULL
GROUP BY department_id
