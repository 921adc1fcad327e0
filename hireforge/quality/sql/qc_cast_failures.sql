SELECT * FROM (
    SELECT process_date, id AS raw_id, unnest(['id', 'department_id', 'job_id', 'datetime']) AS column_name,
           unnest([id, department_id, job_id, datetime]) AS raw_value
    FROM bronze_hired_employees
)
WHERE raw_value IS NOT NULL AND if(column_name = 'datetime', as_date(raw_value) IS NULL, as_id(raw_value) IS NULL)
