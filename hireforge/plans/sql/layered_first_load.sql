WITH lookups AS (SELECT * FROM lookup_survivors QUALIFY process_date = max(process_date) OVER (PARTITION BY feed)),
departments AS (SELECT id, label AS department FROM lookups WHERE feed = 'departments'),
jobs AS (SELECT id, label AS job FROM lookups WHERE feed = 'jobs'),
hires AS (SELECT *, year(as_date(datetime)) AS hire_year FROM newest_survivors WHERE job_id IS NOT NULL),
by_quarter AS (
    SELECT DISTINCT department, job
    FROM hires JOIN departments ON departments.id = department_id JOIN jobs ON jobs.id = job_id
    WHERE hire_year = 2021
),
above_mean AS (
    SELECT departments.id, department FROM hires JOIN departments ON departments.id = department_id
    GROUP BY ALL
    HAVING count(*) > (SELECT avg(size) FROM (SELECT count(*) AS size FROM hires WHERE hire_year = 2021
                                              GROUP BY department_id))
),
tables (layer, table_name, columns, row_count, filled) AS (
    SELECT 'bronze', 'hired_employees',
           ['id string', 'name string', 'datetime string', 'department_id string', 'job_id string',
            'process_date timestamp'],
           count(*), [count(id), count(name), count(datetime), count(department_id), count(job_id)]
    FROM bronze_hired_employees
    UNION ALL
    SELECT 'bronze', 'departments', ['id string', 'department string', 'process_date timestamp'],
           count(*), [count(id), count(department)]
    FROM bronze_departments
    UNION ALL
    SELECT 'bronze', 'jobs', ['id string', 'jobs string', 'process_date timestamp'], count(*), [count(id), count(jobs)]
    FROM bronze_jobs
    UNION ALL
    SELECT 'silver', 'hired_employees',
           ['id bigint', 'name string', 'datetime string', 'department_id bigint', 'job_id bigint'],
           count(*), [count(id), count(name), count(datetime), count(department_id), count(job_id)]
    FROM newest_survivors
    UNION ALL
    SELECT 'silver', 'departments', ['id bigint', 'department string'], count(*), [count(id), count(department)]
    FROM departments
    UNION ALL
    SELECT 'silver', 'jobs', ['id bigint', 'jobs string'], count(*), [count(id), count(job)] FROM jobs
    UNION ALL
    SELECT 'gold', 'employees_hired_by_quarter',
           ['department string', 'jobs string', 'Q1 bigint', 'Q2 bigint', 'Q3 bigint', 'Q4 bigint'],
           count(*), [count(department), count(job)]
    FROM by_quarter
    UNION ALL
    SELECT 'gold', 'departments_hired_above_mean', ['id bigint', 'department string', 'hired bigint'],
           count(*), [count(id), count(department)]
    FROM above_mean
    UNION ALL
    SELECT 'gold', 'log_table',
           ['task_name string', 'status string', 'error_msg string', 'start_date timestamp', 'end_date timestamp',
            'source_count bigint', 'target_count bigint'], 4, []
    UNION ALL
    SELECT 'gold', 'qc_table',
           ['name_of_test string', 'tables string', 'time_of_test string', 'results string', 'conclusion string'], 3, []
)
-- The columns beyond those counted in `filled` are never null.
SELECT layer, table_name, split_part(declared, ' ', 1) AS column_name, list_position(columns, declared)::INT AS ordinal,
       split_part(declared, ' ', 2) AS data_type, starts_with(declared, 'process_date') AS is_partition, row_count,
       coalesce(row_count - filled[ordinal], 0) AS null_count
FROM (SELECT *, unnest(columns) AS declared FROM tables)
