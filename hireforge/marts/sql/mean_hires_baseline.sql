SELECT hire_year, count(*) AS department_groups, sum(size)::BIGINT AS hires, avg(size) AS mean_hires,
       count(*) FILTER (size > mean) AS groups_above
FROM (SELECT *, avg(size) OVER (PARTITION BY hire_year) AS mean FROM department_sizes)
GROUP BY hire_year
