WITH judged AS (
    SELECT *, list_sort(list(source_count::HUGEINT) OVER (
        PARTITION BY task_name ORDER BY start_date, end_date, source_count ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )) AS recent
    FROM (SELECT DISTINCT task_name, start_date, end_date, source_count FROM runs WHERE NOT failed)
)
SELECT task_name, start_date, end_date, source_count, (recent[4] + recent[5]) / 2 AS usual_count, CASE
    WHEN 2 * source_count::HUGEINT > 3 * (recent[4] + recent[5]) THEN 'high'
    WHEN 6 * source_count::HUGEINT < recent[4] + recent[5] THEN 'low'
END AS direction
FROM judged WHERE len(recent) = 8 AND direction IS NOT NULL
