SELECT level, department, jobs,
       sum(Q1)::BIGINT AS Q1, sum(Q2)::BIGINT AS Q2, sum(Q3)::BIGINT AS Q3, sum(Q4)::BIGINT AS Q4,
       sum(Q1 + Q2 + Q3 + Q4)::BIGINT AS hires,
       sum(Q1 + Q2 + Q3 + Q4) / (SELECT sum(Q1 + Q2 + Q3 + Q4) FROM quarter_mart) AS share
FROM (
    SELECT 'pair' AS level, * FROM quarter_mart
    UNION ALL SELECT 'department', * REPLACE (NULL AS jobs) FROM quarter_mart
    UNION ALL SELECT 'job', * REPLACE (NULL AS department) FROM quarter_mart
    UNION ALL SELECT 'total', * REPLACE (NULL AS department, NULL AS jobs) FROM quarter_mart
)
GROUP BY level, department, jobs
