WITH tables (table_name, row_count, columns) AS (VALUES
    ('bronze_hired_employees', (SELECT count(*) FROM bronze_hired_employees),
     ['id string', 'name string', 'datetime string', 'department_id string', 'job_id string',
      'process_date timestamp_ntz']),
    ('bronze_departments', (SELECT count(*) FROM bronze_departments),
     ['id string', 'department string', 'process_date timestamp_ntz']),
    ('bronze_jobs', (SELECT count(*) FROM bronze_jobs), ['id string', 'jobs string', 'process_date timestamp_ntz']),
    ('silver_hired_employees', (SELECT count(*) FROM silver_hired_employees),
     ['id bigint', 'name string', 'datetime string', 'department_id bigint', 'job_id bigint']),
    ('silver_departments', (SELECT count(*) FROM silver_departments), ['id bigint', 'department string']),
    ('silver_jobs', (SELECT count(*) FROM silver_jobs), ['id bigint', 'jobs string']),
    ('gold_employees_hired_by_quarter', 0,
     ['department string', 'jobs string', 'Q1 bigint', 'Q2 bigint', 'Q3 bigint', 'Q4 bigint']),
    ('gold_departments_hired_above_mean', 0, ['id bigint', 'department string', 'hired bigint']),
    ('run_log', (SELECT count(*) FROM run_log),
     ['task_name string', 'status string', 'error_msg string', 'start_date timestamp_ntz', 'end_date timestamp_ntz',
      'source_count bigint', 'target_count bigint']),
    ('qc_results', 0,
     ['name_of_test string', 'tested_tables string', 'time_of_test string', 'results string', 'conclusion string'])
)
SELECT table_name, split_part(declared, ' ', 1) AS column_name, list_position(columns, declared)::INT AS ordinal,
       split_part(declared, ' ', 2) AS data_type, starts_with(declared, 'process_date') AS is_partition, row_count
FROM (SELECT *, unnest(columns) AS declared FROM tables)
