SELECT *, (rank() OVER (PARTITION BY department ORDER BY hires DESC))::INT AS job_rank,
       hires / sum(hires) OVER (PARTITION BY department) AS share
FROM (SELECT department, jobs, count(*) AS hires FROM named_hires WHERE year(hire_date) = 2021 GROUP BY ALL)
QUALIFY job_rank <= 3
