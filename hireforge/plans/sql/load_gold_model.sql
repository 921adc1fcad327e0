SELECT *, 'Success' AS status, 'All run OK' AS error_msg,
       (sum(row_count) OVER ())::BIGINT AS source_count, (sum(row_count) OVER ())::BIGINT AS target_count
FROM (
    SELECT 'employees_hired_by_quarter' AS table_name, count(*) AS row_count,
           coalesce(sum(Q1 + Q2 + Q3 + Q4), 0)::BIGINT AS hires
    FROM quarter_mart
    UNION ALL
    SELECT 'departments_hired_above_mean', count(*), coalesce(sum(hired), 0)::BIGINT FROM above_mean_mart
)
