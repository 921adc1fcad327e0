-- Every lag of each department, in order, from which any quantile can be read.
SELECT department_id, list(days ORDER BY days) AS lags
FROM (SELECT department_id, process_date::DATE - as_date(datetime) AS days FROM typed_hires)
WHERE days IS NOT NULL
GROUP BY department_id
